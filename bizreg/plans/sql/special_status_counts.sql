-- Rows per special status, trimmed and upper-cased.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT upper(trim(SITUACAO_ESPECIAL)) AS special_status, CAST(count(*) AS BIGINT) AS establishments
FROM c WHERE SITUACAO_ESPECIAL IS NOT NULL GROUP BY 1
