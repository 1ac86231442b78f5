WITH r AS (
    SELECT CAST(date_trunc('month', event_created_date) AS DATE) AS event_month, replace(event_alias, '-', '_') AS event_alias
    FROM consumer_events
    WHERE event_created_date IS NOT NULL AND event_alias IS NOT NULL
),
c AS (SELECT event_month, event_alias, count(*) AS n FROM r GROUP BY event_month, event_alias),
mo AS (SELECT DISTINCT event_month FROM r),
al AS (SELECT DISTINCT event_alias FROM r)
SELECT mo.event_month, al.event_alias, CAST(coalesce(c.n, 0) AS BIGINT) AS event_count
FROM mo
CROSS JOIN al
LEFT JOIN c ON c.event_month = mo.event_month AND c.event_alias = al.event_alias
