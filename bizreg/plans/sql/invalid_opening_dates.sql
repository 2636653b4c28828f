-- Distinct unreadable opening-date texts among clean rows.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT DATA_INICIO_ATIVIDADE, CAST(count(*) AS BIGINT) AS count FROM c
WHERE DATA_INICIO_ATIVIDADE IS NOT NULL AND (CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END) IS NULL GROUP BY 1
