-- Per raw column: NULLs, blanks, distinct values, shortest and longest value.
SELECT 'CNPJ_BASICO' AS column_name, CAST(count_if(CNPJ_BASICO IS NULL) AS BIGINT) AS nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND regexp_full_match(CNPJ_BASICO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CNPJ_BASICO) AS BIGINT) AS distinct_values, CAST(min(length(CNPJ_BASICO)) AS INTEGER) AS min_length, CAST(max(length(CNPJ_BASICO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'CNPJ_ORDEM' AS column_name, CAST(count_if(CNPJ_ORDEM IS NULL) AS BIGINT) AS nulls, CAST(count_if(CNPJ_ORDEM IS NOT NULL AND regexp_full_match(CNPJ_ORDEM, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CNPJ_ORDEM) AS BIGINT) AS distinct_values, CAST(min(length(CNPJ_ORDEM)) AS INTEGER) AS min_length, CAST(max(length(CNPJ_ORDEM)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'CNPJ_DV' AS column_name, CAST(count_if(CNPJ_DV IS NULL) AS BIGINT) AS nulls, CAST(count_if(CNPJ_DV IS NOT NULL AND regexp_full_match(CNPJ_DV, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CNPJ_DV) AS BIGINT) AS distinct_values, CAST(min(length(CNPJ_DV)) AS INTEGER) AS min_length, CAST(max(length(CNPJ_DV)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'IDENTIFICADOR_MATRIZ_FILIAL' AS column_name, CAST(count_if(IDENTIFICADOR_MATRIZ_FILIAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(IDENTIFICADOR_MATRIZ_FILIAL IS NOT NULL AND regexp_full_match(IDENTIFICADOR_MATRIZ_FILIAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT IDENTIFICADOR_MATRIZ_FILIAL) AS BIGINT) AS distinct_values, CAST(min(length(IDENTIFICADOR_MATRIZ_FILIAL)) AS INTEGER) AS min_length, CAST(max(length(IDENTIFICADOR_MATRIZ_FILIAL)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'NOME_FANTASIA' AS column_name, CAST(count_if(NOME_FANTASIA IS NULL) AS BIGINT) AS nulls, CAST(count_if(NOME_FANTASIA IS NOT NULL AND regexp_full_match(NOME_FANTASIA, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT NOME_FANTASIA) AS BIGINT) AS distinct_values, CAST(min(length(NOME_FANTASIA)) AS INTEGER) AS min_length, CAST(max(length(NOME_FANTASIA)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'SITUACAO_CADASTRAL' AS column_name, CAST(count_if(SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(SITUACAO_CADASTRAL IS NOT NULL AND regexp_full_match(SITUACAO_CADASTRAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT SITUACAO_CADASTRAL) AS BIGINT) AS distinct_values, CAST(min(length(SITUACAO_CADASTRAL)) AS INTEGER) AS min_length, CAST(max(length(SITUACAO_CADASTRAL)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'DATA_SITUACAO_CADASTRAL' AS column_name, CAST(count_if(DATA_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(DATA_SITUACAO_CADASTRAL IS NOT NULL AND regexp_full_match(DATA_SITUACAO_CADASTRAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT DATA_SITUACAO_CADASTRAL) AS BIGINT) AS distinct_values, CAST(min(length(DATA_SITUACAO_CADASTRAL)) AS INTEGER) AS min_length, CAST(max(length(DATA_SITUACAO_CADASTRAL)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'MOTIVO_SITUACAO_CADASTRAL' AS column_name, CAST(count_if(MOTIVO_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(MOTIVO_SITUACAO_CADASTRAL IS NOT NULL AND regexp_full_match(MOTIVO_SITUACAO_CADASTRAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT MOTIVO_SITUACAO_CADASTRAL) AS BIGINT) AS distinct_values, CAST(min(length(MOTIVO_SITUACAO_CADASTRAL)) AS INTEGER) AS min_length, CAST(max(length(MOTIVO_SITUACAO_CADASTRAL)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'NOME_CIDADE_EXTERIOR' AS column_name, CAST(count_if(NOME_CIDADE_EXTERIOR IS NULL) AS BIGINT) AS nulls, CAST(count_if(NOME_CIDADE_EXTERIOR IS NOT NULL AND regexp_full_match(NOME_CIDADE_EXTERIOR, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT NOME_CIDADE_EXTERIOR) AS BIGINT) AS distinct_values, CAST(min(length(NOME_CIDADE_EXTERIOR)) AS INTEGER) AS min_length, CAST(max(length(NOME_CIDADE_EXTERIOR)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'PAIS' AS column_name, CAST(count_if(PAIS IS NULL) AS BIGINT) AS nulls, CAST(count_if(PAIS IS NOT NULL AND regexp_full_match(PAIS, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT PAIS) AS BIGINT) AS distinct_values, CAST(min(length(PAIS)) AS INTEGER) AS min_length, CAST(max(length(PAIS)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'DATA_INICIO_ATIVIDADE' AS column_name, CAST(count_if(DATA_INICIO_ATIVIDADE IS NULL) AS BIGINT) AS nulls, CAST(count_if(DATA_INICIO_ATIVIDADE IS NOT NULL AND regexp_full_match(DATA_INICIO_ATIVIDADE, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT DATA_INICIO_ATIVIDADE) AS BIGINT) AS distinct_values, CAST(min(length(DATA_INICIO_ATIVIDADE)) AS INTEGER) AS min_length, CAST(max(length(DATA_INICIO_ATIVIDADE)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'CNAE_FISCAL_PRINCIPAL' AS column_name, CAST(count_if(CNAE_FISCAL_PRINCIPAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(CNAE_FISCAL_PRINCIPAL IS NOT NULL AND regexp_full_match(CNAE_FISCAL_PRINCIPAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CNAE_FISCAL_PRINCIPAL) AS BIGINT) AS distinct_values, CAST(min(length(CNAE_FISCAL_PRINCIPAL)) AS INTEGER) AS min_length, CAST(max(length(CNAE_FISCAL_PRINCIPAL)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'CNAE_FISCAL_SECUNDARIA' AS column_name, CAST(count_if(CNAE_FISCAL_SECUNDARIA IS NULL) AS BIGINT) AS nulls, CAST(count_if(CNAE_FISCAL_SECUNDARIA IS NOT NULL AND regexp_full_match(CNAE_FISCAL_SECUNDARIA, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CNAE_FISCAL_SECUNDARIA) AS BIGINT) AS distinct_values, CAST(min(length(CNAE_FISCAL_SECUNDARIA)) AS INTEGER) AS min_length, CAST(max(length(CNAE_FISCAL_SECUNDARIA)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'TIPO_LOGRADOURO' AS column_name, CAST(count_if(TIPO_LOGRADOURO IS NULL) AS BIGINT) AS nulls, CAST(count_if(TIPO_LOGRADOURO IS NOT NULL AND regexp_full_match(TIPO_LOGRADOURO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT TIPO_LOGRADOURO) AS BIGINT) AS distinct_values, CAST(min(length(TIPO_LOGRADOURO)) AS INTEGER) AS min_length, CAST(max(length(TIPO_LOGRADOURO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'LOGRADOURO' AS column_name, CAST(count_if(LOGRADOURO IS NULL) AS BIGINT) AS nulls, CAST(count_if(LOGRADOURO IS NOT NULL AND regexp_full_match(LOGRADOURO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT LOGRADOURO) AS BIGINT) AS distinct_values, CAST(min(length(LOGRADOURO)) AS INTEGER) AS min_length, CAST(max(length(LOGRADOURO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'NUMERO' AS column_name, CAST(count_if(NUMERO IS NULL) AS BIGINT) AS nulls, CAST(count_if(NUMERO IS NOT NULL AND regexp_full_match(NUMERO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT NUMERO) AS BIGINT) AS distinct_values, CAST(min(length(NUMERO)) AS INTEGER) AS min_length, CAST(max(length(NUMERO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'COMPLEMENTO' AS column_name, CAST(count_if(COMPLEMENTO IS NULL) AS BIGINT) AS nulls, CAST(count_if(COMPLEMENTO IS NOT NULL AND regexp_full_match(COMPLEMENTO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT COMPLEMENTO) AS BIGINT) AS distinct_values, CAST(min(length(COMPLEMENTO)) AS INTEGER) AS min_length, CAST(max(length(COMPLEMENTO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'BAIRRO' AS column_name, CAST(count_if(BAIRRO IS NULL) AS BIGINT) AS nulls, CAST(count_if(BAIRRO IS NOT NULL AND regexp_full_match(BAIRRO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT BAIRRO) AS BIGINT) AS distinct_values, CAST(min(length(BAIRRO)) AS INTEGER) AS min_length, CAST(max(length(BAIRRO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'CEP' AS column_name, CAST(count_if(CEP IS NULL) AS BIGINT) AS nulls, CAST(count_if(CEP IS NOT NULL AND regexp_full_match(CEP, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CEP) AS BIGINT) AS distinct_values, CAST(min(length(CEP)) AS INTEGER) AS min_length, CAST(max(length(CEP)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'UF' AS column_name, CAST(count_if(UF IS NULL) AS BIGINT) AS nulls, CAST(count_if(UF IS NOT NULL AND regexp_full_match(UF, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT UF) AS BIGINT) AS distinct_values, CAST(min(length(UF)) AS INTEGER) AS min_length, CAST(max(length(UF)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'MUNICIPIO' AS column_name, CAST(count_if(MUNICIPIO IS NULL) AS BIGINT) AS nulls, CAST(count_if(MUNICIPIO IS NOT NULL AND regexp_full_match(MUNICIPIO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT MUNICIPIO) AS BIGINT) AS distinct_values, CAST(min(length(MUNICIPIO)) AS INTEGER) AS min_length, CAST(max(length(MUNICIPIO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'DDD_1' AS column_name, CAST(count_if(DDD_1 IS NULL) AS BIGINT) AS nulls, CAST(count_if(DDD_1 IS NOT NULL AND regexp_full_match(DDD_1, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT DDD_1) AS BIGINT) AS distinct_values, CAST(min(length(DDD_1)) AS INTEGER) AS min_length, CAST(max(length(DDD_1)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'TELEFONE_1' AS column_name, CAST(count_if(TELEFONE_1 IS NULL) AS BIGINT) AS nulls, CAST(count_if(TELEFONE_1 IS NOT NULL AND regexp_full_match(TELEFONE_1, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT TELEFONE_1) AS BIGINT) AS distinct_values, CAST(min(length(TELEFONE_1)) AS INTEGER) AS min_length, CAST(max(length(TELEFONE_1)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'DDD_2' AS column_name, CAST(count_if(DDD_2 IS NULL) AS BIGINT) AS nulls, CAST(count_if(DDD_2 IS NOT NULL AND regexp_full_match(DDD_2, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT DDD_2) AS BIGINT) AS distinct_values, CAST(min(length(DDD_2)) AS INTEGER) AS min_length, CAST(max(length(DDD_2)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'TELEFONE_2' AS column_name, CAST(count_if(TELEFONE_2 IS NULL) AS BIGINT) AS nulls, CAST(count_if(TELEFONE_2 IS NOT NULL AND regexp_full_match(TELEFONE_2, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT TELEFONE_2) AS BIGINT) AS distinct_values, CAST(min(length(TELEFONE_2)) AS INTEGER) AS min_length, CAST(max(length(TELEFONE_2)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'DDD_FAX' AS column_name, CAST(count_if(DDD_FAX IS NULL) AS BIGINT) AS nulls, CAST(count_if(DDD_FAX IS NOT NULL AND regexp_full_match(DDD_FAX, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT DDD_FAX) AS BIGINT) AS distinct_values, CAST(min(length(DDD_FAX)) AS INTEGER) AS min_length, CAST(max(length(DDD_FAX)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'FAX' AS column_name, CAST(count_if(FAX IS NULL) AS BIGINT) AS nulls, CAST(count_if(FAX IS NOT NULL AND regexp_full_match(FAX, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT FAX) AS BIGINT) AS distinct_values, CAST(min(length(FAX)) AS INTEGER) AS min_length, CAST(max(length(FAX)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'CORREIO_ELETRONICO' AS column_name, CAST(count_if(CORREIO_ELETRONICO IS NULL) AS BIGINT) AS nulls, CAST(count_if(CORREIO_ELETRONICO IS NOT NULL AND regexp_full_match(CORREIO_ELETRONICO, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT CORREIO_ELETRONICO) AS BIGINT) AS distinct_values, CAST(min(length(CORREIO_ELETRONICO)) AS INTEGER) AS min_length, CAST(max(length(CORREIO_ELETRONICO)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'SITUACAO_ESPECIAL' AS column_name, CAST(count_if(SITUACAO_ESPECIAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(SITUACAO_ESPECIAL IS NOT NULL AND regexp_full_match(SITUACAO_ESPECIAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT SITUACAO_ESPECIAL) AS BIGINT) AS distinct_values, CAST(min(length(SITUACAO_ESPECIAL)) AS INTEGER) AS min_length, CAST(max(length(SITUACAO_ESPECIAL)) AS INTEGER) AS max_length FROM establishments
UNION ALL
SELECT 'DATA_SITUACAO_ESPECIAL' AS column_name, CAST(count_if(DATA_SITUACAO_ESPECIAL IS NULL) AS BIGINT) AS nulls, CAST(count_if(DATA_SITUACAO_ESPECIAL IS NOT NULL AND regexp_full_match(DATA_SITUACAO_ESPECIAL, '\s*')) AS BIGINT) AS blanks, CAST(count(DISTINCT DATA_SITUACAO_ESPECIAL) AS BIGINT) AS distinct_values, CAST(min(length(DATA_SITUACAO_ESPECIAL)) AS INTEGER) AS min_length, CAST(max(length(DATA_SITUACAO_ESPECIAL)) AS INTEGER) AS max_length FROM establishments
