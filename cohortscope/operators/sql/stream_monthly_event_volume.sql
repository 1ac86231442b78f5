SELECT CAST(date_trunc('month', event_created_date) AS DATE) AS event_month,
       replace(event_alias, '-', '_') AS event_alias,
       count(*) AS event_count
FROM consumer_events
WHERE event_created_date IS NOT NULL AND event_alias IS NOT NULL
GROUP BY 1, 2
