-- uses: mortgage_cohorts, linked_events
WITH history AS (
    SELECT mortgage_id,
           coalesce(list(DISTINCT event_alias) FILTER (months_since_start BETWEEN 1 AND 3), []) AS seen,
           coalesce(list(DISTINCT months_since_start) FILTER (event_category = 'engagement'), []) AS months,
           min(event_date) FILTER (event_alias = 'intent') AS intent_date
    FROM linked_events
    GROUP BY mortgage_id
),
stages AS (
    SELECT *,
           coalesce(list_max([list_position(['email_sent', 'email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent'], s)
                              FOR s IN seen]), 0) AS stage
    FROM mortgage_cohorts LEFT JOIN history USING (mortgage_id)
    WHERE first_email_date IS NOT NULL
)
SELECT mortgage_id, lender, cohort_month, mortgage_state, expiry_date, closed_date, first_email_date,
       coalesce(list_contains(months, 1), false)::INTEGER AS engaged_month_1,
       coalesce(list_contains(months, 2), false)::INTEGER AS engaged_month_2,
       coalesce(list_contains(months, 3), false)::INTEGER AS engaged_month_3,
       coalesce(list_has_any(months, [1, 2, 3]), false)::INTEGER AS engaged_m1_to_m3,
       coalesce(list_contains(seen, 'intent'), false)::INTEGER AS had_intent,
       coalesce(list_contains(seen, 'email_clicked'), false)::INTEGER AS reached_email_clicked,
       coalesce(list_contains(seen, 'logged_in'), false)::INTEGER AS reached_logged_in,
       coalesce(list_contains(seen, 'subtopic_read'), false)::INTEGER AS reached_subtopic_read,
       coalesce(list_contains(seen, 'start_review'), false)::INTEGER AS reached_start_review,
       coalesce(list_contains(seen, 'intent'), false)::INTEGER AS reached_intent,
       ['no_engagement', 'email_sent', 'email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent'][1 + stage] AS funnel_stage_label,
       stage::INTEGER AS funnel_stage_reached,
       (intent_date - first_email_date)::INTEGER AS days_to_intent,
       (closed_date - first_email_date)::INTEGER AS days_to_close,
       coalesce(intent_date <= closed_date, false)::INTEGER AS intent_before_close
FROM stages
