-- uses: stg_events, links
SELECT l.mortgage_id, min(e.event_date) AS first_intent_date
FROM links l
JOIN stg_events e ON e.consumer_id = l.consumer_id
WHERE e.event_alias = 'intent' AND e.event_date IS NOT NULL
GROUP BY l.mortgage_id
