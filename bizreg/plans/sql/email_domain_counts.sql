-- Clean rows per valid email domain.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
e AS (SELECT lower(trim(CORREIO_ELETRONICO)) AS email FROM c WHERE regexp_full_match(lower(trim(CORREIO_ELETRONICO)), '[^@\s]+@[^@\s]+'))
SELECT split_part(email, '@', 2) AS domain, CAST(count(*) AS BIGINT) AS establishments FROM e GROUP BY 1
