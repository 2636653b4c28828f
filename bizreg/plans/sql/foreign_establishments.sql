-- Rows abroad per country code, with distinct foreign cities.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT PAIS, CAST(count(*) AS BIGINT) AS establishments, CAST(count(DISTINCT NOME_CIDADE_EXTERIOR) AS BIGINT) AS cities
FROM c WHERE PAIS IS NOT NULL GROUP BY PAIS
