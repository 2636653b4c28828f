-- Companies and declared capital per head-office state.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), co AS (SELECT DISTINCT * FROM companies), h AS (SELECT DISTINCT UF, CNPJ_BASICO FROM c WHERE CNPJ_ORDEM = '0001')
SELECT h.UF, CAST(count(*) AS BIGINT) AS companies,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(CASE WHEN contains(trim(co.CAPITAL_SOCIAL), ',') THEN replace(replace(trim(co.CAPITAL_SOCIAL), '.', ''), ',', '.') ELSE trim(co.CAPITAL_SOCIAL) END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(CASE WHEN contains(trim(co.CAPITAL_SOCIAL), ',') THEN replace(replace(trim(co.CAPITAL_SOCIAL), '.', ''), ',', '.') ELSE trim(co.CAPITAL_SOCIAL) END AS DOUBLE) END), 0) AS DOUBLE) AS capital_total
FROM h JOIN co ON h.CNPJ_BASICO = co.CNPJ_BASICO GROUP BY h.UF
