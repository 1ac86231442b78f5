SELECT * FROM (
SELECT 'mortgages' AS table_name, 'mortgage_id' AS column_name, CAST(count(CASE WHEN mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN mortgage_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM mortgages
UNION ALL
SELECT 'mortgages' AS table_name, 'firm_alias' AS column_name, CAST(count(CASE WHEN firm_alias IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN firm_alias IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM mortgages
UNION ALL
SELECT 'mortgages' AS table_name, 'mortgage_type' AS column_name, CAST(count(CASE WHEN mortgage_type IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN mortgage_type IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM mortgages
UNION ALL
SELECT 'mortgages' AS table_name, 'mortgage_state' AS column_name, CAST(count(CASE WHEN mortgage_state IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN mortgage_state IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM mortgages
UNION ALL
SELECT 'mortgages' AS table_name, 'mortgage_expiry_date' AS column_name, CAST(count(CASE WHEN mortgage_expiry_date IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN mortgage_expiry_date IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM mortgages
UNION ALL
SELECT 'mortgages' AS table_name, 'mortgage_closed_date' AS column_name, CAST(count(CASE WHEN mortgage_closed_date IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN mortgage_closed_date IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM mortgages
UNION ALL
SELECT 'applicants' AS table_name, 'applicant_id' AS column_name, CAST(count(CASE WHEN applicant_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN applicant_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM applicants
UNION ALL
SELECT 'applicants' AS table_name, 'applicant_mortgage_id' AS column_name, CAST(count(CASE WHEN applicant_mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN applicant_mortgage_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM applicants
UNION ALL
SELECT 'applicants' AS table_name, 'applicant_consumer_id' AS column_name, CAST(count(CASE WHEN applicant_consumer_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN applicant_consumer_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM applicants
UNION ALL
SELECT 'consumer_events' AS table_name, 'event_id' AS column_name, CAST(count(CASE WHEN event_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN event_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM consumer_events
UNION ALL
SELECT 'consumer_events' AS table_name, 'event_consumer_id' AS column_name, CAST(count(CASE WHEN event_consumer_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN event_consumer_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM consumer_events
UNION ALL
SELECT 'consumer_events' AS table_name, 'event_mortgage_id' AS column_name, CAST(count(CASE WHEN event_mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN event_mortgage_id IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM consumer_events
UNION ALL
SELECT 'consumer_events' AS table_name, 'event_created_date' AS column_name, CAST(count(CASE WHEN event_created_date IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN event_created_date IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM consumer_events
UNION ALL
SELECT 'consumer_events' AS table_name, 'event_alias' AS column_name, CAST(count(CASE WHEN event_alias IS NULL THEN 1 END) AS BIGINT) AS null_count,
       CAST(100 * count(CASE WHEN event_alias IS NULL THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS null_pct
FROM consumer_events
)
WHERE null_count > 0
