-- The seven-line registry summary.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), a AS (SELECT *, CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END AS DATA_ABERTURA, CAST(floor(date_diff('day', CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END, DATE '2025-11-28') / 365.0) AS BIGINT) AS IDADE_EM_ANOS FROM c),
t AS (SELECT count(*) AS n, count_if(SITUACAO_CADASTRAL = '02') AS act, count_if(SITUACAO_CADASTRAL <> '02') AS ina,
             avg(IDADE_EM_ANOS) AS mean_age FROM a),
k AS (SELECT CNAE_FISCAL_PRINCIPAL AS code, count(*) AS n FROM a WHERE CNAE_FISCAL_PRINCIPAL IS NOT NULL GROUP BY 1
      ORDER BY n DESC, code LIMIT 10),
y AS (SELECT year(DATA_ABERTURA) AS yr, count(*) AS n FROM a WHERE DATA_ABERTURA IS NOT NULL GROUP BY 1 ORDER BY n DESC, yr LIMIT 1)
SELECT 'total_empresas' AS estatistica, CAST(n AS VARCHAR) AS valor FROM t
UNION ALL SELECT 'empresas_ativas', CAST(act AS VARCHAR) FROM t
UNION ALL SELECT 'empresas_inativas', CAST(ina AS VARCHAR) FROM t
UNION ALL SELECT 'idade_media_empresas', CAST(CAST(mean_age AS DOUBLE) AS VARCHAR) FROM t
UNION ALL SELECT 'top_10_cnae', '[' || coalesce(string_agg('(''' || code || ''', ' || CAST(n AS VARCHAR) || ')', ', ' ORDER BY n DESC, code), '') || ']' FROM k
UNION ALL SELECT 'ano_com_mais_aberturas', CAST(yr AS VARCHAR) FROM y
UNION ALL SELECT 'quantidade_aberturas_no_top_ano', CAST(n AS VARCHAR) FROM y
