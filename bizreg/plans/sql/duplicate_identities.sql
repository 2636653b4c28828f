-- Identities in two or more clean rows, with distinct versions.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
v AS (SELECT concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) AS CNPJ_COMPLETO, CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, IDENTIFICADOR_MATRIZ_FILIAL, NOME_FANTASIA, SITUACAO_CADASTRAL, DATA_SITUACAO_CADASTRAL, MOTIVO_SITUACAO_CADASTRAL, NOME_CIDADE_EXTERIOR, PAIS, DATA_INICIO_ATIVIDADE, CNAE_FISCAL_PRINCIPAL, CNAE_FISCAL_SECUNDARIA, TIPO_LOGRADOURO, LOGRADOURO, NUMERO, COMPLEMENTO, BAIRRO, CEP, UF, MUNICIPIO, DDD_1, TELEFONE_1, DDD_2, TELEFONE_2, DDD_FAX, FAX, CORREIO_ELETRONICO, SITUACAO_ESPECIAL, DATA_SITUACAO_ESPECIAL, count(*) AS n FROM c WHERE length(concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV)) = 14 GROUP BY ALL)
SELECT CNPJ_COMPLETO, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions FROM v
GROUP BY 1 HAVING sum(n) >= 2
