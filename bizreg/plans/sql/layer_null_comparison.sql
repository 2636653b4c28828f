-- NULLs per column before and after cleaning.
SELECT 'CNPJ_BASICO' AS column_name, CAST(count_if(CNPJ_BASICO IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND CNPJ_BASICO IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'CNPJ_ORDEM' AS column_name, CAST(count_if(CNPJ_ORDEM IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND CNPJ_ORDEM IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'CNPJ_DV' AS column_name, CAST(count_if(CNPJ_DV IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND CNPJ_DV IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'IDENTIFICADOR_MATRIZ_FILIAL' AS column_name, CAST(count_if(IDENTIFICADOR_MATRIZ_FILIAL IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND IDENTIFICADOR_MATRIZ_FILIAL IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'NOME_FANTASIA' AS column_name, CAST(count_if(NOME_FANTASIA IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'SITUACAO_CADASTRAL' AS column_name, CAST(count_if(SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'DATA_SITUACAO_CADASTRAL' AS column_name, CAST(count_if(DATA_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND DATA_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'MOTIVO_SITUACAO_CADASTRAL' AS column_name, CAST(count_if(MOTIVO_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND MOTIVO_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'NOME_CIDADE_EXTERIOR' AS column_name, CAST(count_if(NOME_CIDADE_EXTERIOR IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'PAIS' AS column_name, CAST(count_if(PAIS IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'DATA_INICIO_ATIVIDADE' AS column_name, CAST(count_if(DATA_INICIO_ATIVIDADE IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND DATA_INICIO_ATIVIDADE IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'CNAE_FISCAL_PRINCIPAL' AS column_name, CAST(count_if(CNAE_FISCAL_PRINCIPAL IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND CNAE_FISCAL_PRINCIPAL IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'CNAE_FISCAL_SECUNDARIA' AS column_name, CAST(count_if(CNAE_FISCAL_SECUNDARIA IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'TIPO_LOGRADOURO' AS column_name, CAST(count_if(TIPO_LOGRADOURO IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'LOGRADOURO' AS column_name, CAST(count_if(LOGRADOURO IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND LOGRADOURO IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'NUMERO' AS column_name, CAST(count_if(NUMERO IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND NUMERO IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'COMPLEMENTO' AS column_name, CAST(count_if(COMPLEMENTO IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'BAIRRO' AS column_name, CAST(count_if(BAIRRO IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND BAIRRO IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'CEP' AS column_name, CAST(count_if(CEP IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'UF' AS column_name, CAST(count_if(UF IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND UF IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'MUNICIPIO' AS column_name, CAST(count_if(MUNICIPIO IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND MUNICIPIO IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'DDD_1' AS column_name, CAST(count_if(DDD_1 IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'TELEFONE_1' AS column_name, CAST(count_if(TELEFONE_1 IS NULL) AS BIGINT) AS raw_nulls, CAST(count_if(CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL AND TELEFONE_1 IS NULL) AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'DDD_2' AS column_name, CAST(count_if(DDD_2 IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'TELEFONE_2' AS column_name, CAST(count_if(TELEFONE_2 IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'DDD_FAX' AS column_name, CAST(count_if(DDD_FAX IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'FAX' AS column_name, CAST(count_if(FAX IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'CORREIO_ELETRONICO' AS column_name, CAST(count_if(CORREIO_ELETRONICO IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'SITUACAO_ESPECIAL' AS column_name, CAST(count_if(SITUACAO_ESPECIAL IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
UNION ALL
SELECT 'DATA_SITUACAO_ESPECIAL' AS column_name, CAST(count_if(DATA_SITUACAO_ESPECIAL IS NULL) AS BIGINT) AS raw_nulls, CAST(0 AS BIGINT) AS clean_nulls FROM establishments
