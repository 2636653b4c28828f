-- Establishments opened, closed and still open per state and month, from one current row per identity.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) ORDER BY CASE WHEN regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{8}') THEN CAST(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d') AS DATE) END DESC NULLS LAST, SITUACAO_CADASTRAL DESC NULLS LAST, CNPJ_BASICO DESC NULLS LAST, CNPJ_ORDEM DESC NULLS LAST, CNPJ_DV DESC NULLS LAST, IDENTIFICADOR_MATRIZ_FILIAL DESC NULLS LAST, NOME_FANTASIA DESC NULLS LAST, SITUACAO_CADASTRAL DESC NULLS LAST, DATA_SITUACAO_CADASTRAL DESC NULLS LAST, MOTIVO_SITUACAO_CADASTRAL DESC NULLS LAST, NOME_CIDADE_EXTERIOR DESC NULLS LAST, PAIS DESC NULLS LAST, DATA_INICIO_ATIVIDADE DESC NULLS LAST, CNAE_FISCAL_PRINCIPAL DESC NULLS LAST, CNAE_FISCAL_SECUNDARIA DESC NULLS LAST, TIPO_LOGRADOURO DESC NULLS LAST, LOGRADOURO DESC NULLS LAST, NUMERO DESC NULLS LAST, COMPLEMENTO DESC NULLS LAST, BAIRRO DESC NULLS LAST, CEP DESC NULLS LAST, UF DESC NULLS LAST, MUNICIPIO DESC NULLS LAST, DDD_1 DESC NULLS LAST, TELEFONE_1 DESC NULLS LAST, DDD_2 DESC NULLS LAST, TELEFONE_2 DESC NULLS LAST, DDD_FAX DESC NULLS LAST, FAX DESC NULLS LAST, CORREIO_ELETRONICO DESC NULLS LAST, SITUACAO_ESPECIAL DESC NULLS LAST, DATA_SITUACAO_ESPECIAL DESC NULLS LAST) AS rn FROM c WHERE length(concat_ws('', CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV)) = 14),
d AS (SELECT UF, coalesce(SITUACAO_CADASTRAL = '08', false) AS is_closed,
        CASE WHEN regexp_full_match(DATA_INICIO_ATIVIDADE, '[0-9]{8}') THEN CAST(try_strptime(DATA_INICIO_ATIVIDADE, '%Y%m%d') AS DATE) END AS opened,
        CASE WHEN regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{8}') THEN CAST(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d') AS DATE) END AS closed
      FROM r WHERE rn = 1),
k AS (SELECT * FROM d WHERE opened <= DATE '2025-11-28' AND (NOT is_closed OR closed >= opened)),
months AS (SELECT UF, unnest(generate_series(date_trunc('month', min(opened)), TIMESTAMP '2025-11-01', INTERVAL 1 MONTH))::DATE AS month
      FROM k GROUP BY UF),
o AS (SELECT UF, date_trunc('month', opened)::DATE AS month, count(*) AS n FROM k GROUP BY ALL),
x AS (SELECT UF, date_trunc('month', closed)::DATE AS month, count(*) AS n FROM k
      WHERE is_closed AND closed <= DATE '2025-11-28' GROUP BY ALL),
e AS (SELECT m.UF, m.month, coalesce(o.n, 0) AS openings, coalesce(x.n, 0) AS closures FROM months m
      LEFT JOIN o ON o.UF = m.UF AND o.month = m.month LEFT JOIN x ON x.UF = m.UF AND x.month = m.month)
SELECT UF, month, openings, closures,
       CAST(sum(openings - closures) OVER (PARTITION BY UF ORDER BY month) AS BIGINT) AS open_at_end FROM e
