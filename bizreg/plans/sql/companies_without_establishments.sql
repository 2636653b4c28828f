-- Companies with no establishment row at all.
WITH co AS (SELECT DISTINCT * FROM companies)
SELECT CNPJ_BASICO, RAZAO_SOCIAL FROM co
WHERE NOT EXISTS (SELECT 1 FROM establishments e WHERE e.CNPJ_BASICO = co.CNPJ_BASICO)
