-- Clean rows per state and municipality, with the municipality name.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
n AS (SELECT UF, MUNICIPIO, CAST(count(*) AS BIGINT) AS count FROM c GROUP BY 1, 2)
SELECT n.UF, n.MUNICIPIO, m.name, n.count FROM n LEFT JOIN municipalities m ON m.code = n.MUNICIPIO AND m.uf = n.UF
