-- Per gold column: type, NULLs and numeric statistics.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), f AS (SELECT
    CNPJ_BASICO,
    CNPJ_ORDEM,
    CNPJ_DV,
    IDENTIFICADOR_MATRIZ_FILIAL,
    coalesce(NOME_FANTASIA, 'SEM_NOME') AS NOME_FANTASIA,
    SITUACAO_CADASTRAL,
    DATA_SITUACAO_CADASTRAL,
    MOTIVO_SITUACAO_CADASTRAL,
    coalesce(NOME_CIDADE_EXTERIOR, 'NAO_INFORMADO') AS NOME_CIDADE_EXTERIOR,
    coalesce(PAIS, 'BRASIL') AS PAIS,
    DATA_INICIO_ATIVIDADE,
    CNAE_FISCAL_PRINCIPAL,
    coalesce(CNAE_FISCAL_SECUNDARIA, 'NAO_INFORMADO') AS CNAE_FISCAL_SECUNDARIA,
    coalesce(TIPO_LOGRADOURO, 'NAO_INFORMADO') AS TIPO_LOGRADOURO,
    LOGRADOURO,
    NUMERO,
    coalesce(COMPLEMENTO, 'NAO_INFORMADO') AS COMPLEMENTO,
    BAIRRO,
    coalesce(CEP, 'NAO_INFORMADO') AS CEP,
    UF,
    MUNICIPIO,
    coalesce(DDD_1, 'NAO_INFORMADO') AS DDD_1,
    TELEFONE_1,
    coalesce(DDD_2, 'NAO_INFORMADO') AS DDD_2,
    coalesce(TELEFONE_2, 'NAO_INFORMADO') AS TELEFONE_2,
    coalesce(DDD_FAX, 'NAO_INFORMADO') AS DDD_FAX,
    coalesce(FAX, 'NAO_INFORMADO') AS FAX,
    coalesce(CORREIO_ELETRONICO, 'NAO_INFORMADO') AS CORREIO_ELETRONICO,
    coalesce(SITUACAO_ESPECIAL, 'NAO_INFORMADO') AS SITUACAO_ESPECIAL,
    coalesce(DATA_SITUACAO_ESPECIAL, 'NAO_INFORMADO') AS DATA_SITUACAO_ESPECIAL
  FROM c), g AS (SELECT *, concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) AS CNPJ_COMPLETO, CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END AS DATA_ABERTURA, CAST(floor(date_diff('day', CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END, DATE '2025-11-28') / 365.0) AS BIGINT) AS IDADE_EM_ANOS, (SITUACAO_CADASTRAL = '02') AS ATIVO FROM f)
SELECT 'CNPJ_BASICO' AS column_name, CAST(1 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CNPJ_BASICO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CNPJ_ORDEM' AS column_name, CAST(2 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CNPJ_ORDEM IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CNPJ_DV' AS column_name, CAST(3 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CNPJ_DV IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'IDENTIFICADOR_MATRIZ_FILIAL' AS column_name, CAST(4 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(IDENTIFICADOR_MATRIZ_FILIAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'NOME_FANTASIA' AS column_name, CAST(5 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(NOME_FANTASIA IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'SITUACAO_CADASTRAL' AS column_name, CAST(6 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DATA_SITUACAO_CADASTRAL' AS column_name, CAST(7 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(DATA_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'MOTIVO_SITUACAO_CADASTRAL' AS column_name, CAST(8 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(MOTIVO_SITUACAO_CADASTRAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'NOME_CIDADE_EXTERIOR' AS column_name, CAST(9 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(NOME_CIDADE_EXTERIOR IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'PAIS' AS column_name, CAST(10 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(PAIS IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DATA_INICIO_ATIVIDADE' AS column_name, CAST(11 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(DATA_INICIO_ATIVIDADE IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CNAE_FISCAL_PRINCIPAL' AS column_name, CAST(12 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CNAE_FISCAL_PRINCIPAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CNAE_FISCAL_SECUNDARIA' AS column_name, CAST(13 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CNAE_FISCAL_SECUNDARIA IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'TIPO_LOGRADOURO' AS column_name, CAST(14 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(TIPO_LOGRADOURO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'LOGRADOURO' AS column_name, CAST(15 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(LOGRADOURO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'NUMERO' AS column_name, CAST(16 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(NUMERO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'COMPLEMENTO' AS column_name, CAST(17 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(COMPLEMENTO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'BAIRRO' AS column_name, CAST(18 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(BAIRRO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CEP' AS column_name, CAST(19 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CEP IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'UF' AS column_name, CAST(20 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(UF IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'MUNICIPIO' AS column_name, CAST(21 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(MUNICIPIO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DDD_1' AS column_name, CAST(22 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(DDD_1 IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'TELEFONE_1' AS column_name, CAST(23 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(TELEFONE_1 IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DDD_2' AS column_name, CAST(24 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(DDD_2 IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'TELEFONE_2' AS column_name, CAST(25 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(TELEFONE_2 IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DDD_FAX' AS column_name, CAST(26 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(DDD_FAX IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'FAX' AS column_name, CAST(27 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(FAX IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CORREIO_ELETRONICO' AS column_name, CAST(28 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CORREIO_ELETRONICO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'SITUACAO_ESPECIAL' AS column_name, CAST(29 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(SITUACAO_ESPECIAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DATA_SITUACAO_ESPECIAL' AS column_name, CAST(30 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(DATA_SITUACAO_ESPECIAL IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'CNPJ_COMPLETO' AS column_name, CAST(31 AS INTEGER) AS position, 'StringType()' AS data_type, CAST(count_if(CNPJ_COMPLETO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'DATA_ABERTURA' AS column_name, CAST(32 AS INTEGER) AS position, 'DateType()' AS data_type, CAST(count_if(DATA_ABERTURA IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'IDADE_EM_ANOS' AS column_name, CAST(33 AS INTEGER) AS position, 'LongType()' AS data_type, CAST(count_if(IDADE_EM_ANOS IS NULL) AS BIGINT) AS nulls, CAST(count(IDADE_EM_ANOS) AS BIGINT) AS n, CAST(avg(IDADE_EM_ANOS) AS DOUBLE) AS mean, CAST(stddev_samp(IDADE_EM_ANOS) AS DOUBLE) AS stddev, CAST(min(IDADE_EM_ANOS) AS DOUBLE) AS min, CAST(max(IDADE_EM_ANOS) AS DOUBLE) AS max FROM g
UNION ALL
SELECT 'ATIVO' AS column_name, CAST(34 AS INTEGER) AS position, 'BooleanType()' AS data_type, CAST(count_if(ATIVO IS NULL) AS BIGINT) AS nulls, CAST(NULL AS BIGINT) AS n, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM g
