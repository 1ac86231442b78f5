WITH c AS (
    SELECT replace(event_alias, '-', '_') AS event_alias, count(*) AS event_count
    FROM consumer_events
    WHERE event_alias IS NOT NULL
    GROUP BY replace(event_alias, '-', '_')
)
SELECT event_alias, event_count,
       CAST(CASE WHEN list_position(['email_sent', 'email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent'], event_alias) > 0
                 THEN list_position(['email_sent', 'email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent'], event_alias)
                 ELSE 6 + row_number() OVER (
                     PARTITION BY list_position(['email_sent', 'email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent'], event_alias) > 0
                     ORDER BY event_alias) END AS INTEGER) AS sort_order
FROM c
