-- Every clean row with its company's attributes.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL), co AS (SELECT DISTINCT * FROM companies)
SELECT concat_ws('', c.CNPJ_BASICO, c.CNPJ_ORDEM, c.CNPJ_DV) AS CNPJ_COMPLETO, c.UF, co.RAZAO_SOCIAL, co.NATUREZA_JURIDICA, co.PORTE_EMPRESA,
       CASE WHEN regexp_full_match(CASE WHEN contains(trim(co.CAPITAL_SOCIAL), ',') THEN replace(replace(trim(co.CAPITAL_SOCIAL), '.', ''), ',', '.') ELSE trim(co.CAPITAL_SOCIAL) END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(CASE WHEN contains(trim(co.CAPITAL_SOCIAL), ',') THEN replace(replace(trim(co.CAPITAL_SOCIAL), '.', ''), ',', '.') ELSE trim(co.CAPITAL_SOCIAL) END AS DOUBLE) END AS capital
FROM c LEFT JOIN co ON c.CNPJ_BASICO = co.CNPJ_BASICO
