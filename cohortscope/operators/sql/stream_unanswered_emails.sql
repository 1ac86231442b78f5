WITH acts AS (
    SELECT *, replace(event_alias, '-', '_') AS stage FROM consumer_events
    WHERE event_consumer_id IS NOT NULL AND event_created_date IS NOT NULL
)
SELECT DISTINCT event_id, event_consumer_id AS consumer_id, event_mortgage_id AS mortgage_id, event_created_date AS sent_at
FROM acts e
WHERE stage = 'email_sent' AND event_created_date + INTERVAL 7 DAY <= (SELECT max(event_created_date) FROM consumer_events)
  AND NOT EXISTS (
      SELECT 1 FROM acts c
      WHERE c.stage = 'email_clicked' AND c.event_consumer_id = e.event_consumer_id
        AND c.event_created_date > e.event_created_date AND c.event_created_date <= e.event_created_date + INTERVAL 7 DAY
  )
