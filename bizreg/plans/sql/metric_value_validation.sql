-- Pushes whose task, key or value cannot be read.
WITH r AS (SELECT *, CASE WHEN task IS NULL OR task NOT IN ('extract_bronze', 'analisar_qualidade', 'limpar_dados', 'transformar_dados', 'gerar_estatisticas', 'load_database') THEN 'task'
                          WHEN key IS NULL OR key NOT IN ('start_time', 'end_time', 'duration', 'cpu_percent', 'memory_mb', 'registros', 'throughput', 'num_partitions', 'num_cols') THEN 'key'
                          WHEN NOT (value IS NULL OR (key IN ('start_time', 'end_time') AND (CASE WHEN regexp_full_match(trim(value), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(value) AS TIMESTAMP) END) IS NOT NULL) OR (key IN ('registros', 'num_partitions', 'num_cols') AND (CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END) IS NOT NULL) OR (key IN ('duration', 'cpu_percent', 'memory_mb', 'throughput') AND (CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(value) AS DOUBLE)) THEN TRY_CAST(trim(value) AS DOUBLE) END) IS NOT NULL)) THEN 'value' END AS reason FROM metric_events)
SELECT run_id, task, key, value, CAST(pushed_at AS TIMESTAMP) AS pushed_at, reason FROM r WHERE reason IS NOT NULL
