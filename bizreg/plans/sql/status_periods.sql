-- From when to when each registration status of an establishment was valid.
WITH begun AS (
  SELECT concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) AS CNPJ_COMPLETO, SITUACAO_CADASTRAL,
         CASE WHEN regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{8}') THEN CAST(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d') AS DATE) END AS valid_from
  FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
dated AS (SELECT CNPJ_COMPLETO, valid_from, max(SITUACAO_CADASTRAL) AS SITUACAO_CADASTRAL FROM begun
  WHERE length(CNPJ_COMPLETO) = 14 AND valid_from IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w AS position, lag(SITUACAO_CADASTRAL) OVER w AS before
  FROM dated WINDOW w AS (PARTITION BY CNPJ_COMPLETO ORDER BY valid_from))
SELECT CNPJ_COMPLETO, SITUACAO_CADASTRAL, valid_from,
       lead(valid_from) OVER (PARTITION BY CNPJ_COMPLETO ORDER BY valid_from) AS valid_to
FROM marked WHERE position = 1 OR before IS DISTINCT FROM SITUACAO_CADASTRAL
