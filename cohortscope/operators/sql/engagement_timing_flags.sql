-- uses: signal_base, linked_events
SELECT b.mortgage_id,
       CAST(coalesce(max(CASE WHEN e.months_since_start = 1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_m1,
       CAST(coalesce(max(CASE WHEN e.months_since_start = 2 THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_m2,
       CAST(coalesce(max(CASE WHEN e.months_since_start = 3 THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_m3,
       b.had_intent, b.is_switched
FROM signal_base b
LEFT JOIN (
    SELECT * FROM linked_events
    WHERE event_alias IN ('email_clicked', 'logged_in', 'subtopic_read', 'start_review')
) e ON e.mortgage_id = b.mortgage_id
WHERE b.in_cohort = 1
GROUP BY b.mortgage_id, b.had_intent, b.is_switched
