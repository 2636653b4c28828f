-- Per opening year: opened, still active, closed and the closed share.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
a AS (SELECT *, CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END AS d FROM c)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS opened,
       CAST(count_if(SITUACAO_CADASTRAL = '02') AS BIGINT) AS active,
       CAST(count_if(SITUACAO_CADASTRAL = '08') AS BIGINT) AS closed,
       CAST(count_if(SITUACAO_CADASTRAL = '08') AS DOUBLE) / count(*) AS closed_share
FROM a WHERE d IS NOT NULL GROUP BY 1
