-- Gold row count, column count and printed size in MiB.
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
SELECT CAST(count(*) AS BIGINT) AS total_registros, CAST(34 AS INTEGER) AS total_colunas,
       CAST(coalesce(sum(530 + coalesce(length(CNPJ_BASICO) + 2, 4) + coalesce(length(CNPJ_ORDEM) + 2, 4) + coalesce(length(CNPJ_DV) + 2, 4) + coalesce(length(IDENTIFICADOR_MATRIZ_FILIAL) + 2, 4) + coalesce(length(NOME_FANTASIA) + 2, 4) + coalesce(length(SITUACAO_CADASTRAL) + 2, 4) + coalesce(length(DATA_SITUACAO_CADASTRAL) + 2, 4) + coalesce(length(MOTIVO_SITUACAO_CADASTRAL) + 2, 4) + coalesce(length(NOME_CIDADE_EXTERIOR) + 2, 4) + coalesce(length(PAIS) + 2, 4) + coalesce(length(DATA_INICIO_ATIVIDADE) + 2, 4) + coalesce(length(CNAE_FISCAL_PRINCIPAL) + 2, 4) + coalesce(length(CNAE_FISCAL_SECUNDARIA) + 2, 4) + coalesce(length(TIPO_LOGRADOURO) + 2, 4) + coalesce(length(LOGRADOURO) + 2, 4) + coalesce(length(NUMERO) + 2, 4) + coalesce(length(COMPLEMENTO) + 2, 4) + coalesce(length(BAIRRO) + 2, 4) + coalesce(length(CEP) + 2, 4) + coalesce(length(UF) + 2, 4) + coalesce(length(MUNICIPIO) + 2, 4) + coalesce(length(DDD_1) + 2, 4) + coalesce(length(TELEFONE_1) + 2, 4) + coalesce(length(DDD_2) + 2, 4) + coalesce(length(TELEFONE_2) + 2, 4) + coalesce(length(DDD_FAX) + 2, 4) + coalesce(length(FAX) + 2, 4) + coalesce(length(CORREIO_ELETRONICO) + 2, 4) + coalesce(length(SITUACAO_ESPECIAL) + 2, 4) + coalesce(length(DATA_SITUACAO_ESPECIAL) + 2, 4) + coalesce(length(CNPJ_COMPLETO) + 2, 4) + coalesce(19 + length(CAST(year(DATA_ABERTURA) AS VARCHAR)) + length(CAST(month(DATA_ABERTURA) AS VARCHAR)) + length(CAST(day(DATA_ABERTURA) AS VARCHAR)), 4) + coalesce(length(CAST(IDADE_EM_ANOS AS VARCHAR)), 4) + coalesce(CASE WHEN ATIVO THEN 4 WHEN NOT ATIVO THEN 5 END, 4)), 0) AS DOUBLE) / 1048576 AS tamanho_mb_aprox
FROM g
