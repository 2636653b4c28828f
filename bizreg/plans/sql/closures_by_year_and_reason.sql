-- Closed rows per closure year and reason.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
d AS (SELECT MOTIVO_SITUACAO_CADASTRAL, CASE WHEN regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{8}') THEN CAST(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d') AS DATE) END AS closed_on FROM c WHERE SITUACAO_CADASTRAL = '08')
SELECT CAST(year(closed_on) AS INTEGER) AS year, MOTIVO_SITUACAO_CADASTRAL, CAST(count(*) AS BIGINT) AS closures
FROM d WHERE closed_on IS NOT NULL GROUP BY 1, 2
