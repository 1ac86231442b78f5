-- uses: engagement_spine, engagement_timing_flags, adhoc_cohort
WITH reported AS (
    SELECT c.mortgage_id, c.cohort_month,
           max(CASE WHEN e.event_id IS NOT NULL THEN 1 ELSE 0 END) AS engaged,
           max(CASE WHEN lower(e.event_alias) = 'intent' THEN 1 ELSE 0 END) AS intent
    FROM adhoc_cohort c
    LEFT JOIN applicants a ON a.applicant_mortgage_id = c.mortgage_id
    LEFT JOIN consumer_events e
           ON e.event_consumer_id = a.applicant_consumer_id
          AND lower(e.event_alias) NOT IN ('email_sent', 'email-sent')
          AND e.event_created_date >= c.cohort_month
          AND e.event_created_date < c.cohort_month + INTERVAL 3 MONTH
    GROUP BY c.mortgage_id, c.cohort_month
)
SELECT m.mortgage_id, m.firm_alias AS lender,
       s.cohort_month AS cohort_month_model, r.cohort_month AS cohort_month_adhoc,
       s.engaged_m1_to_m3 AS engaged_model, r.engaged AS engaged_adhoc,
       greatest(t.engaged_m1, t.engaged_m2, t.engaged_m3) AS engaged_notebook,
       s.had_intent AS intent_model, r.intent AS intent_adhoc, t.had_intent AS intent_notebook
FROM mortgages m
LEFT JOIN engagement_spine s ON s.mortgage_id = m.mortgage_id
LEFT JOIN engagement_timing_flags t ON t.mortgage_id = m.mortgage_id
LEFT JOIN reported r ON r.mortgage_id = m.mortgage_id
WHERE (cohort_month_model, engaged_model, intent_model) IS DISTINCT FROM (cohort_month_adhoc, engaged_adhoc, intent_adhoc)
   OR (engaged_model, intent_model) IS DISTINCT FROM (engaged_notebook, intent_notebook)
