-- Per company base of clean rows: name, size, capital, distinct establishments, branches and states.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
co AS (SELECT DISTINCT * FROM companies),
b AS (SELECT CNPJ_BASICO, CAST(count(DISTINCT CNPJ_ORDEM) AS BIGINT) AS establishments,
             CAST(count(DISTINCT CASE WHEN IDENTIFICADOR_MATRIZ_FILIAL = '2' THEN CNPJ_ORDEM END) AS BIGINT) AS branches,
             CAST(count(DISTINCT UF) AS BIGINT) AS states
      FROM c GROUP BY CNPJ_BASICO)
SELECT b.CNPJ_BASICO, co.RAZAO_SOCIAL, co.PORTE_EMPRESA,
       CASE WHEN regexp_full_match(CASE WHEN contains(trim(co.CAPITAL_SOCIAL), ',') THEN replace(replace(trim(co.CAPITAL_SOCIAL), '.', ''), ',', '.') ELSE trim(co.CAPITAL_SOCIAL) END, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(CASE WHEN contains(trim(co.CAPITAL_SOCIAL), ',') THEN replace(replace(trim(co.CAPITAL_SOCIAL), '.', ''), ',', '.') ELSE trim(co.CAPITAL_SOCIAL) END AS DOUBLE) END AS capital,
       b.establishments, b.branches, b.states
FROM b LEFT JOIN co ON b.CNPJ_BASICO = co.CNPJ_BASICO
