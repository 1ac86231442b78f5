WITH hits AS (
    SELECT replace(event_alias, '-', '_') AS event_alias
    FROM consumer_events
    WHERE replace(event_alias, '-', '_') IN ('email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent')
      AND event_mortgage_id IS NULL
)
SELECT event_alias, count(*) AS alias_count,
       (SELECT count(*) FROM hits) AS total_count,
       CAST(100 * (SELECT count(*) FROM hits) AS DOUBLE) / (SELECT count(*) FROM consumer_events) AS pct_of_events
FROM hits
GROUP BY event_alias
