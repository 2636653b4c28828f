WITH readings AS (
    SELECT DISTINCT run_id, task, reading, read_at, CASE WHEN isfinite(value) THEN value END AS value
    FROM resource_readings
), starts AS (
    SELECT *, row_number() OVER w AS attempt, lead(started_at) OVER w AS next_start
    FROM (SELECT DISTINCT run_id, task, read_at AS started_at FROM readings WHERE reading IN ('cpu_before', 'rss_before'))
    WINDOW w AS (PARTITION BY run_id, task ORDER BY started_at)
), times AS (
    SELECT s.run_id, s.task, s.attempt, r.reading, r.read_at, max(r.value) AS value
    FROM starts s JOIN readings r ON r.run_id = s.run_id AND r.task = s.task AND r.read_at >= s.started_at
        AND (s.next_start IS NULL OR r.read_at < s.next_start)
        AND (r.reading LIKE '%_after' OR r.read_at = s.started_at)
    GROUP BY ALL
), chosen AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, task, attempt, reading ORDER BY read_at) AS place FROM times
), placed AS (
    SELECT run_id, task, attempt,
        max(value) FILTER (reading = 'cpu_after') - max(value) FILTER (reading = 'cpu_before') AS cpu_percent,
        (max(value) FILTER (reading = 'rss_after') - max(value) FILTER (reading = 'rss_before')) / 1048576 AS memory_mb
    FROM chosen WHERE place = 1 GROUP BY ALL
)
SELECT s.run_id, s.task, s.attempt::INTEGER AS attempt, s.started_at, p.cpu_percent, p.memory_mb
FROM starts s LEFT JOIN placed p USING (run_id, task, attempt)
