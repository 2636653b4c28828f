-- Raw status values outside the five registry codes.
SELECT SITUACAO_CADASTRAL, CAST(count(*) AS BIGINT) AS count FROM establishments
WHERE SITUACAO_CADASTRAL IS NULL OR SITUACAO_CADASTRAL NOT IN ('01', '02', '03', '04', '08')
GROUP BY 1
