-- Per state: head-office flags on numbers other than 0001, and branch flags on 0001.
WITH c AS (SELECT * FROM establishments WHERE CNPJ_BASICO IS NOT NULL AND UF IS NOT NULL AND MUNICIPIO IS NOT NULL)
SELECT UF, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(IDENTIFICADOR_MATRIZ_FILIAL = '1' AND CNPJ_ORDEM <> '0001') AS BIGINT) AS head_flag_not_0001,
       CAST(count_if(IDENTIFICADOR_MATRIZ_FILIAL = '2' AND CNPJ_ORDEM = '0001') AS BIGINT) AS branch_flag_on_0001
FROM c GROUP BY UF
