-- Per state, municipality and activity section: establishments and the section's share of the municipality.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
n AS (SELECT c.UF, c.MUNICIPIO, a.section, CAST(count(*) AS BIGINT) AS establishments
      FROM c LEFT JOIN activity_codes a ON a.code = c.CNAE_FISCAL_PRINCIPAL GROUP BY 1, 2, 3)
SELECT UF, MUNICIPIO, section, establishments,
       CAST(establishments AS DOUBLE) / sum(establishments) OVER (PARTITION BY UF, MUNICIPIO) AS share
FROM n
