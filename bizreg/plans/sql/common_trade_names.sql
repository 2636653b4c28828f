-- Twenty most shared normalised trade names.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
n AS (SELECT upper(trim(regexp_replace(NOME_FANTASIA, '\s+', ' ', 'g'))) AS trade_name FROM c WHERE NOME_FANTASIA IS NOT NULL),
k AS (SELECT trade_name, CAST(count(*) AS BIGINT) AS count FROM n WHERE length(trade_name) > 0 GROUP BY 1)
SELECT trade_name, count, CAST(row_number() OVER (ORDER BY count DESC, trade_name) AS INTEGER) AS rank
FROM k ORDER BY count DESC, trade_name LIMIT 20
