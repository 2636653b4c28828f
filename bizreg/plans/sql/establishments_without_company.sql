-- Bases of clean rows absent from the company extract.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT CNPJ_BASICO, CAST(count(*) AS BIGINT) AS rows FROM c
WHERE CNPJ_BASICO NOT IN (SELECT CNPJ_BASICO FROM companies) GROUP BY 1
