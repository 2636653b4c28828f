-- Per secondary activity code: rows listing it and all mentions.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
r AS (SELECT row_number() OVER () AS rid, CNAE_FISCAL_SECUNDARIA AS s FROM c WHERE CNAE_FISCAL_SECUNDARIA IS NOT NULL),
p AS (SELECT rid, trim(unnest(string_split(s, ','))) AS code FROM r)
SELECT code, CAST(count(DISTINCT rid) AS BIGINT) AS establishments, CAST(count(*) AS BIGINT) AS mentions
FROM p WHERE length(code) > 0 GROUP BY code
