-- Landed archives and CSV files with kind, size and time.
SELECT path, CASE WHEN suffix(path, '.zip') THEN 'zip' ELSE 'csv' END AS kind, length,
       CAST(modificationTime AS TIMESTAMP) AS modification_time
FROM landing_files WHERE suffix(path, '.zip') OR suffix(path, '.csv')
