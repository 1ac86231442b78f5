-- uses: stg_events, links, stg_mortgages
SELECT DISTINCT e.event_id, m.mortgage_id, e.consumer_id, e.event_date, m.lender, m.expiry_date
FROM stg_events e
JOIN links l ON l.consumer_id = e.consumer_id
JOIN stg_mortgages m ON m.mortgage_id = l.mortgage_id
WHERE e.event_alias = 'intent' AND e.event_date IS NOT NULL AND m.mortgage_state = 'open'
