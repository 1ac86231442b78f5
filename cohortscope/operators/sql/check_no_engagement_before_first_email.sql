-- uses: stg_events, links, mortgage_cohorts
SELECT c.mortgage_id, e.event_id, min(e.event_date) AS event_date, min(c.first_email_date) AS first_email_date
FROM stg_events e
JOIN (SELECT DISTINCT mortgage_id, consumer_id FROM links) l ON l.consumer_id = e.consumer_id
JOIN mortgage_cohorts c ON c.mortgage_id = l.mortgage_id
WHERE e.event_category = 'engagement' AND e.event_date IS NOT NULL
  AND c.first_email_date IS NOT NULL AND e.event_date < c.first_email_date
GROUP BY c.mortgage_id, e.event_id
