-- Activity codes that establishments list together, compared with chance.
WITH input AS (
  SELECT row_number() OVER () AS id, CNAE_FISCAL_PRINCIPAL AS main, CNAE_FISCAL_SECUNDARIA AS others
  FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
listed AS (SELECT id, trim(main) AS code FROM input UNION SELECT id, trim(unnest(string_split(others, ','))) FROM input),
codes AS (SELECT * FROM listed WHERE code <> ''),
single AS (SELECT code, count(*) AS n FROM codes GROUP BY code),
pairs AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS establishments
  FROM codes a JOIN codes b ON a.id = b.id AND a.code < b.code GROUP BY ALL)
SELECT code_a, code_b, establishments,
       establishments * CAST((SELECT count(*) FROM input) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.code = code_a JOIN single b ON b.code = code_b
