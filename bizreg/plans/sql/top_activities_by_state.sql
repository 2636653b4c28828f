-- Three most frequent main activity codes per state.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
n AS (SELECT UF, CNAE_FISCAL_PRINCIPAL, CAST(count(*) AS BIGINT) AS count FROM c
      WHERE CNAE_FISCAL_PRINCIPAL IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY UF ORDER BY count DESC, CNAE_FISCAL_PRINCIPAL) AS INTEGER) AS rank FROM n)
SELECT UF, rank, CNAE_FISCAL_PRINCIPAL, count FROM r WHERE rank <= 3
