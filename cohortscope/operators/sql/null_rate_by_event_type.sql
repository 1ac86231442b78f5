SELECT replace(event_alias, '-', '_') AS event_alias,
       CAST(count(CASE WHEN event_mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_count,
       count(*) AS total,
       CAST(100 * count(CASE WHEN event_mortgage_id IS NULL THEN 1 END) AS DOUBLE) / count(*) AS pct_null
FROM consumer_events
WHERE event_alias IS NOT NULL
GROUP BY replace(event_alias, '-', '_')
