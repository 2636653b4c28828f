-- Clean rows per main activity code with description and section.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
n AS (SELECT CNAE_FISCAL_PRINCIPAL, CAST(count(*) AS BIGINT) AS count FROM c WHERE CNAE_FISCAL_PRINCIPAL IS NOT NULL GROUP BY 1)
SELECT n.CNAE_FISCAL_PRINCIPAL, n.count, a.description, a.section
FROM n LEFT JOIN activity_codes a ON a.code = n.CNAE_FISCAL_PRINCIPAL
