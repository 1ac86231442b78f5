SELECT event_id, event_consumer_id, event_mortgage_id, event_created_date, event_alias,
       CASE WHEN event_alias IS NULL THEN 'null_alias' ELSE 'null_timestamp' END AS reason
FROM consumer_events
WHERE event_alias IS NULL OR event_created_date IS NULL
