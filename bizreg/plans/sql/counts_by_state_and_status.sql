-- Clean rows per state and status text.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT UF, SITUACAO_CADASTRAL, CAST(count(*) AS BIGINT) AS count FROM c GROUP BY 1, 2
