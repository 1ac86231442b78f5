-- uses: mortgage_cohorts, attributed_events
SELECT c.mortgage_id, c.lender, c.cohort_month, c.mortgage_state, c.first_email_date,
       CAST(coalesce(max(CASE WHEN a.months_since_start = 1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_month_1,
       CAST(coalesce(max(CASE WHEN a.months_since_start = 2 THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_month_2,
       CAST(coalesce(max(CASE WHEN a.months_since_start = 3 THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_month_3,
       CAST(coalesce(max(CASE WHEN a.event_alias = 'intent' THEN 1 ELSE 0 END), 0) AS INTEGER) AS had_intent,
       CAST(coalesce(max(CASE WHEN a.mortgage_id IS NOT NULL THEN 1 ELSE 0 END), 0) AS INTEGER) AS engaged_m1_to_m3
FROM mortgage_cohorts c
LEFT JOIN attributed_events a ON a.mortgage_id = c.mortgage_id
WHERE c.first_email_date IS NOT NULL
GROUP BY c.mortgage_id, c.lender, c.cohort_month, c.mortgage_state, c.first_email_date
