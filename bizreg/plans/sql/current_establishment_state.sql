-- One current gold row per 14-character identity.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) ORDER BY CASE WHEN regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{8}') THEN CAST(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d') AS DATE) END DESC NULLS LAST, SITUACAO_CADASTRAL DESC NULLS LAST, CNPJ_BASICO DESC NULLS LAST, CNPJ_ORDEM DESC NULLS LAST, CNPJ_DV DESC NULLS LAST, IDENTIFICADOR_MATRIZ_FILIAL DESC NULLS LAST, NOME_FANTASIA DESC NULLS LAST, SITUACAO_CADASTRAL DESC NULLS LAST, DATA_SITUACAO_CADASTRAL DESC NULLS LAST, MOTIVO_SITUACAO_CADASTRAL DESC NULLS LAST, NOME_CIDADE_EXTERIOR DESC NULLS LAST, PAIS DESC NULLS LAST, DATA_INICIO_ATIVIDADE DESC NULLS LAST, CNAE_FISCAL_PRINCIPAL DESC NULLS LAST, CNAE_FISCAL_SECUNDARIA DESC NULLS LAST, TIPO_LOGRADOURO DESC NULLS LAST, LOGRADOURO DESC NULLS LAST, NUMERO DESC NULLS LAST, COMPLEMENTO DESC NULLS LAST, BAIRRO DESC NULLS LAST, CEP DESC NULLS LAST, UF DESC NULLS LAST, MUNICIPIO DESC NULLS LAST, DDD_1 DESC NULLS LAST, TELEFONE_1 DESC NULLS LAST, DDD_2 DESC NULLS LAST, TELEFONE_2 DESC NULLS LAST, DDD_FAX DESC NULLS LAST, FAX DESC NULLS LAST, CORREIO_ELETRONICO DESC NULLS LAST, SITUACAO_ESPECIAL DESC NULLS LAST, DATA_SITUACAO_ESPECIAL DESC NULLS LAST) AS rn FROM c WHERE length(concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV)) = 14),
c2 AS (SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, IDENTIFICADOR_MATRIZ_FILIAL, NOME_FANTASIA, SITUACAO_CADASTRAL, DATA_SITUACAO_CADASTRAL, MOTIVO_SITUACAO_CADASTRAL, NOME_CIDADE_EXTERIOR, PAIS, DATA_INICIO_ATIVIDADE, CNAE_FISCAL_PRINCIPAL, CNAE_FISCAL_SECUNDARIA, TIPO_LOGRADOURO, LOGRADOURO, NUMERO, COMPLEMENTO, BAIRRO, CEP, UF, MUNICIPIO, DDD_1, TELEFONE_1, DDD_2, TELEFONE_2, DDD_FAX, FAX, CORREIO_ELETRONICO, SITUACAO_ESPECIAL, DATA_SITUACAO_ESPECIAL FROM r WHERE rn = 1),
f AS (SELECT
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
  FROM c2), g AS (SELECT *, concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) AS CNPJ_COMPLETO, CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END AS DATA_ABERTURA, CAST(floor(date_diff('day', CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END, DATE '2025-11-28') / 365.0) AS BIGINT) AS IDADE_EM_ANOS, (SITUACAO_CADASTRAL = '02') AS ATIVO FROM f)
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, IDENTIFICADOR_MATRIZ_FILIAL, NOME_FANTASIA, SITUACAO_CADASTRAL, DATA_SITUACAO_CADASTRAL, MOTIVO_SITUACAO_CADASTRAL, NOME_CIDADE_EXTERIOR, PAIS, DATA_INICIO_ATIVIDADE, CNAE_FISCAL_PRINCIPAL, CNAE_FISCAL_SECUNDARIA, TIPO_LOGRADOURO, LOGRADOURO, NUMERO, COMPLEMENTO, BAIRRO, CEP, UF, MUNICIPIO, DDD_1, TELEFONE_1, DDD_2, TELEFONE_2, DDD_FAX, FAX, CORREIO_ELETRONICO, SITUACAO_ESPECIAL, DATA_SITUACAO_ESPECIAL, CNPJ_COMPLETO, DATA_ABERTURA, IDADE_EM_ANOS, ATIVO FROM g
