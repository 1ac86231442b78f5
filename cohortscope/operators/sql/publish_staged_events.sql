SELECT CAST(date_trunc('month', event_created_date) AS DATE) AS event_month, count(*) AS row_count
FROM consumer_events
GROUP BY 1
