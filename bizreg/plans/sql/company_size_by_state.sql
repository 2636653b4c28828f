-- Companies per head-office state and size code.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), co AS (SELECT DISTINCT * FROM companies), h AS (SELECT DISTINCT UF, CNPJ_BASICO FROM c WHERE CNPJ_ORDEM = '0001')
SELECT h.UF, co.PORTE_EMPRESA, CAST(count(*) AS BIGINT) AS companies
FROM h JOIN co ON h.CNPJ_BASICO = co.CNPJ_BASICO GROUP BY 1, 2
