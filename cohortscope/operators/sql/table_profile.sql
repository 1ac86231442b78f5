WITH m AS (
    SELECT count(*) AS r, count(mortgage_id) AS c1, count(firm_alias) AS c2, count(mortgage_type) AS c3,
           count(mortgage_state) AS c4, count(mortgage_expiry_date) AS c5, count(mortgage_closed_date) AS c6
    FROM mortgages
),
a AS (
    SELECT count(*) AS r, count(applicant_id) AS c1, count(applicant_mortgage_id) AS c2, count(applicant_consumer_id) AS c3
    FROM applicants
),
e AS (
    SELECT count(*) AS r, count(event_id) AS c1, count(event_consumer_id) AS c2, count(event_mortgage_id) AS c3,
           count(event_created_date) AS c4, count(event_alias) AS c5
    FROM consumer_events
)
SELECT 'mortgages' AS table_name, 'mortgage_id' AS column_name, 'bigint' AS data_type, r AS row_count, 6 AS column_count, c1 AS non_null_count FROM m
UNION ALL SELECT 'mortgages', 'firm_alias', 'string', r, 6, c2 FROM m
UNION ALL SELECT 'mortgages', 'mortgage_type', 'string', r, 6, c3 FROM m
UNION ALL SELECT 'mortgages', 'mortgage_state', 'string', r, 6, c4 FROM m
UNION ALL SELECT 'mortgages', 'mortgage_expiry_date', 'date', r, 6, c5 FROM m
UNION ALL SELECT 'mortgages', 'mortgage_closed_date', 'date', r, 6, c6 FROM m
UNION ALL SELECT 'applicants', 'applicant_id', 'bigint', r, 3, c1 FROM a
UNION ALL SELECT 'applicants', 'applicant_mortgage_id', 'bigint', r, 3, c2 FROM a
UNION ALL SELECT 'applicants', 'applicant_consumer_id', 'bigint', r, 3, c3 FROM a
UNION ALL SELECT 'consumer_events', 'event_id', 'bigint', r, 5, c1 FROM e
UNION ALL SELECT 'consumer_events', 'event_consumer_id', 'bigint', r, 5, c2 FROM e
UNION ALL SELECT 'consumer_events', 'event_mortgage_id', 'bigint', r, 5, c3 FROM e
UNION ALL SELECT 'consumer_events', 'event_created_date', 'timestamp_ntz', r, 5, c4 FROM e
UNION ALL SELECT 'consumer_events', 'event_alias', 'string', r, 5, c5 FROM e
