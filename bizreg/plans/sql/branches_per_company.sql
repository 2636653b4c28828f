-- Per company base: distinct establishments, branches and states among clean rows.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT CNPJ_BASICO, CAST(count(DISTINCT CNPJ_ORDEM) AS BIGINT) AS establishments,
       CAST(count(DISTINCT CASE WHEN IDENTIFICADOR_MATRIZ_FILIAL = '2' THEN CNPJ_ORDEM END) AS BIGINT) AS branches,
       CAST(count(DISTINCT UF) AS BIGINT) AS states
FROM c GROUP BY CNPJ_BASICO
