-- Mean whole-year age of clean rows with a valid opening date.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), a AS (SELECT *, CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END AS DATA_ABERTURA, CAST(floor(date_diff('day', CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END, DATE '2025-11-28') / 365.0) AS BIGINT) AS IDADE_EM_ANOS FROM c)
SELECT CAST(avg(IDADE_EM_ANOS) AS DOUBLE) AS idade_media_empresas FROM a
