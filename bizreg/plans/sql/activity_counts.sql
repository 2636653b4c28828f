-- Total, active and inactive clean rows.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS total_empresas,
       CAST(count_if(SITUACAO_CADASTRAL = '02') AS BIGINT) AS empresas_ativas,
       CAST(count_if(SITUACAO_CADASTRAL <> '02') AS BIGINT) AS empresas_inativas
FROM c
