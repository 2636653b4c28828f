-- Row counts of the published tables.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT 'silver_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM establishments
UNION ALL SELECT 'silver_clean', CAST(count(*) AS BIGINT) FROM c
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM c
