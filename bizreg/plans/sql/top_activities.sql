-- Ten most frequent main activity codes.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
n AS (SELECT CNAE_FISCAL_PRINCIPAL, CAST(count(*) AS BIGINT) AS count FROM c
      WHERE CNAE_FISCAL_PRINCIPAL IS NOT NULL GROUP BY 1)
SELECT CNAE_FISCAL_PRINCIPAL, count,
       CAST(row_number() OVER (ORDER BY count DESC, CNAE_FISCAL_PRINCIPAL) AS INTEGER) AS rank
FROM n ORDER BY count DESC, CNAE_FISCAL_PRINCIPAL LIMIT 10
