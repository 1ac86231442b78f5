-- uses: stg_mortgages, first_email, first_intent, primary_consumer, linked_events
WITH w AS (
    SELECT mortgage_id,
           max(CASE WHEN event_alias = 'email_clicked' THEN 1 ELSE 0 END) AS r2,
           max(CASE WHEN event_alias = 'logged_in' THEN 1 ELSE 0 END) AS r3,
           max(CASE WHEN event_alias = 'subtopic_read' THEN 1 ELSE 0 END) AS r4,
           max(CASE WHEN event_alias = 'start_review' THEN 1 ELSE 0 END) AS r5,
           max(CASE WHEN event_alias = 'intent' THEN 1 ELSE 0 END) AS r6
    FROM linked_events
    WHERE months_since_start BETWEEN 1 AND 3
    GROUP BY mortgage_id
),
b AS (
    SELECT m.mortgage_id, m.lender, m.mortgage_type, m.mortgage_state, m.expiry_date, m.closed_date,
           p.consumer_id, f.first_email_date, i.first_intent_date,
           CAST(CASE WHEN f.first_email_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS reached_email_sent,
           CAST(coalesce(w.r2, 0) AS INTEGER) AS reached_email_clicked,
           CAST(coalesce(w.r3, 0) AS INTEGER) AS reached_logged_in,
           CAST(coalesce(w.r4, 0) AS INTEGER) AS reached_subtopic_read,
           CAST(coalesce(w.r5, 0) AS INTEGER) AS reached_start_review,
           CAST(coalesce(w.r6, 0) AS INTEGER) AS reached_intent,
           CAST(CASE WHEN i.first_intent_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS had_intent,
           CAST(CASE WHEN m.mortgage_state = 'switched' THEN 1 ELSE 0 END AS INTEGER) AS is_switched,
           CAST(CASE WHEN f.first_email_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS in_cohort
    FROM stg_mortgages m
    LEFT JOIN first_email f ON f.mortgage_id = m.mortgage_id
    LEFT JOIN first_intent i ON i.mortgage_id = m.mortgage_id
    LEFT JOIN primary_consumer p ON p.mortgage_id = m.mortgage_id
    LEFT JOIN w ON w.mortgage_id = m.mortgage_id
),
s AS (
    SELECT *, CAST(greatest(reached_email_sent, 2 * reached_email_clicked, 3 * reached_logged_in,
                            4 * reached_subtopic_read, 5 * reached_start_review, 6 * reached_intent) AS INTEGER) AS stage
    FROM b
)
SELECT mortgage_id, lender, mortgage_type, mortgage_state, expiry_date, closed_date, consumer_id,
       first_email_date, first_intent_date, reached_email_sent, reached_email_clicked, reached_logged_in,
       reached_subtopic_read, reached_start_review, reached_intent, had_intent, is_switched, in_cohort,
       stage AS funnel_stage_reached,
       ['No engagement', 'Email sent', 'Clicked email', 'Logged in', 'Read content', 'Started review', 'Showed intent'][stage + 1] AS funnel_stage_label,
       CAST(date_diff('day', first_email_date, first_intent_date) AS INTEGER) AS days_to_intent,
       CAST(date_diff('day', first_email_date, closed_date) AS INTEGER) AS days_to_close
FROM s
