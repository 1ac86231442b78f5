-- uses: links
WITH sent AS (
    SELECT l.consumer_id, e.event_created_date AS sent_at, min(l.mortgage_id) AS mortgage_id
    FROM consumer_events e
    JOIN links l ON l.mortgage_id = e.event_mortgage_id
    WHERE replace(e.event_alias, '-', '_') = 'email_sent' AND e.event_created_date IS NOT NULL
      AND l.mortgage_id IN (SELECT mortgage_id FROM mortgages)
    GROUP BY ALL
)
SELECT e.event_id, e.event_consumer_id AS consumer_id, replace(e.event_alias, '-', '_') AS event_alias,
       e.event_created_date::DATE AS event_date, s.mortgage_id, s.sent_at::DATE AS email_date,
       date_diff('day', s.sent_at::DATE, e.event_created_date::DATE)::INTEGER AS days_since_email
FROM consumer_events e
ASOF LEFT JOIN sent s ON s.consumer_id = e.event_consumer_id AND e.event_created_date >= s.sent_at
WHERE replace(e.event_alias, '-', '_') IN ('email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent')
