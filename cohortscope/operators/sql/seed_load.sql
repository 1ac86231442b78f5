SELECT 'mortgages' AS table_name, count(*) AS row_count FROM mortgages
UNION ALL SELECT 'applicants', count(*) FROM applicants
UNION ALL SELECT 'consumer_events', count(*) FROM consumer_events
