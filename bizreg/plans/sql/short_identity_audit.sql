-- Identifier lengths other than 14.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT CAST(length(concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV)) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS count FROM c
WHERE length(concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV)) <> 14 GROUP BY 1
