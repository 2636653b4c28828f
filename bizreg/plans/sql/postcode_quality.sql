-- Postcode classes among clean rows.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT CASE WHEN CEP IS NULL THEN 'missing' WHEN regexp_full_match(CEP, '[0-9]{8}') THEN 'valid'
            WHEN regexp_full_match(CEP, '[0-9]{1,7}') THEN 'short' ELSE 'other' END AS class,
       CAST(count(*) AS BIGINT) AS count
FROM c GROUP BY 1
