WITH acts AS (
    SELECT DISTINCT event_consumer_id AS consumer_id, event_created_date AS t, event_id FROM consumer_events
    WHERE replace(event_alias, '-', '_') IN ('email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent')
      AND event_consumer_id IS NOT NULL AND event_created_date IS NOT NULL
), gaps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY consumer_id ORDER BY t) >= INTERVAL 30 MINUTE, false) AS opens FROM acts
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY consumer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT consumer_id, min(t) AS visit_start, max(t) AS visit_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY consumer_id, visit
