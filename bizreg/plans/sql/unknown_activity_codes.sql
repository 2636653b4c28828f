-- Main activity codes the lookup does not know.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT CNAE_FISCAL_PRINCIPAL, CAST(count(*) AS BIGINT) AS count FROM c
WHERE CNAE_FISCAL_PRINCIPAL IS NOT NULL AND CNAE_FISCAL_PRINCIPAL NOT IN (SELECT code FROM activity_codes) GROUP BY 1
