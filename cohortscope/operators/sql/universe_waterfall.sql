-- uses: signal_base
WITH active AS (
    SELECT DISTINCT event_consumer_id FROM consumer_events WHERE event_consumer_id IS NOT NULL
),
c AS (
    SELECT CAST(count(*) AS BIGINT) AS c1,
           CAST(count(b.consumer_id) AS BIGINT) AS c2,
           CAST(count(a.event_consumer_id) AS BIGINT) AS c3,
           CAST(count(CASE WHEN b.in_cohort = 1 THEN 1 END) AS BIGINT) AS c4,
           CAST(count(CASE WHEN b.had_intent = 1 THEN 1 END) AS BIGINT) AS c5,
           CAST(count(CASE WHEN b.is_switched = 1 THEN 1 END) AS BIGINT) AS c6
    FROM signal_base b
    LEFT JOIN active a ON a.event_consumer_id = b.consumer_id
),
steps AS (
    SELECT 1 AS step, 'All mortgages' AS universe, c1 AS n, c1 AS total FROM c
    UNION ALL SELECT 2, 'Has a consumer (in applicants)', c2, c1 FROM c
    UNION ALL SELECT 3, 'Has at least one event (via consumer)', c3, c1 FROM c
    UNION ALL SELECT 4, 'Has first email_sent (cohort)', c4, c1 FROM c
    UNION ALL SELECT 5, 'Showed intent', c5, c1 FROM c
    UNION ALL SELECT 6, 'Switched', c6, c1 FROM c
)
SELECT CAST(step AS INTEGER) AS step, universe, n AS mortgage_count,
       CASE WHEN total > 0 THEN CAST((2000 * n + total) // (2 * total) AS DOUBLE) / 10.0 END AS pct_of_total
FROM steps
