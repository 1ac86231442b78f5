-- uses: linked_events
SELECT mortgage_id, consumer_id, event_id, event_alias, event_date, first_email_date, cohort_month, months_since_start
FROM linked_events
WHERE event_category = 'engagement' AND months_since_start BETWEEN 1 AND 3
