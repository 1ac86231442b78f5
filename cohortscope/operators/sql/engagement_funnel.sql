-- uses: mortgage_cohorts, linked_events
SELECT *,
       CAST(greatest(reached_email_sent, 2 * reached_email_clicked, 3 * reached_logged_in,
                     4 * reached_subtopic_read, 5 * reached_start_review, 6 * reached_intent) AS INTEGER) AS funnel_stage_reached,
       ['no_engagement', 'email_sent', 'email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent'][
           1 + greatest(reached_email_sent, 2 * reached_email_clicked, 3 * reached_logged_in,
                        4 * reached_subtopic_read, 5 * reached_start_review, 6 * reached_intent)] AS funnel_stage_label
FROM (
    SELECT c.mortgage_id, c.lender, c.cohort_month, c.mortgage_state,
           CAST(coalesce(max(CASE WHEN w.event_alias = 'email_sent' THEN 1 ELSE 0 END), 0) AS INTEGER) AS reached_email_sent,
           CAST(coalesce(max(CASE WHEN w.event_alias = 'email_clicked' THEN 1 ELSE 0 END), 0) AS INTEGER) AS reached_email_clicked,
           CAST(coalesce(max(CASE WHEN w.event_alias = 'logged_in' THEN 1 ELSE 0 END), 0) AS INTEGER) AS reached_logged_in,
           CAST(coalesce(max(CASE WHEN w.event_alias = 'subtopic_read' THEN 1 ELSE 0 END), 0) AS INTEGER) AS reached_subtopic_read,
           CAST(coalesce(max(CASE WHEN w.event_alias = 'start_review' THEN 1 ELSE 0 END), 0) AS INTEGER) AS reached_start_review,
           CAST(coalesce(max(CASE WHEN w.event_alias = 'intent' THEN 1 ELSE 0 END), 0) AS INTEGER) AS reached_intent
    FROM mortgage_cohorts c
    LEFT JOIN (SELECT * FROM linked_events WHERE months_since_start BETWEEN 1 AND 3) w ON w.mortgage_id = c.mortgage_id
    WHERE c.first_email_date IS NOT NULL
    GROUP BY c.mortgage_id, c.lender, c.cohort_month, c.mortgage_state
)
