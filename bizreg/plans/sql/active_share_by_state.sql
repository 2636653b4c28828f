-- Per state: total, active and active share.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT UF, CAST(count(*) AS BIGINT) AS total, CAST(count_if(SITUACAO_CADASTRAL = '02') AS BIGINT) AS active,
       CAST(count_if(SITUACAO_CADASTRAL = '02') AS DOUBLE) / count(*) AS active_share
FROM c GROUP BY UF
