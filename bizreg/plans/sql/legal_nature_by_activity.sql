-- Clean rows per company legal nature and activity section.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), co AS (SELECT DISTINCT * FROM companies)
SELECT co.NATUREZA_JURIDICA, a.section, CAST(count(*) AS BIGINT) AS establishments
FROM c LEFT JOIN co ON c.CNPJ_BASICO = co.CNPJ_BASICO
LEFT JOIN activity_codes a ON a.code = c.CNAE_FISCAL_PRINCIPAL GROUP BY 1, 2
