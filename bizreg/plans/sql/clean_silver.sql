-- The silver clean layer.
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
  FROM c)
SELECT * FROM f
