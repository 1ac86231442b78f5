-- uses: stg_mortgages, stg_applicants, stg_events, mortgage_cohorts, mart_cohort_engagement, mart_cohort_summary, mart_mortgage_detail, check_no_engagement_before_first_email, check_single_cohort
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
SELECT 'stg_mortgages' AS model, 'mortgage_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT mortgage_id FROM stg_mortgages WHERE mortgage_id IS NOT NULL GROUP BY mortgage_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_applicants' AS model, 'applicant_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT applicant_id FROM stg_applicants WHERE applicant_id IS NOT NULL GROUP BY applicant_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_events' AS model, 'event_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT event_id FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_cohort_summary' AS model, 'cohort_month' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT cohort_month FROM mart_cohort_summary WHERE cohort_month IS NOT NULL GROUP BY cohort_month HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_mortgage_detail' AS model, 'mortgage_id' AS column_name, 'unique' AS check_name, (SELECT count(*) FROM (SELECT mortgage_id FROM mart_mortgage_detail WHERE mortgage_id IS NOT NULL GROUP BY mortgage_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_mortgages', 'mortgage_id', 'not_null', (SELECT count(CASE WHEN mortgage_id IS NULL THEN 1 END) FROM stg_mortgages)
UNION ALL
SELECT 'stg_applicants', 'applicant_id', 'not_null', (SELECT count(CASE WHEN applicant_id IS NULL THEN 1 END) FROM stg_applicants)
UNION ALL
SELECT 'stg_applicants', 'mortgage_id', 'not_null', (SELECT count(CASE WHEN mortgage_id IS NULL THEN 1 END) FROM stg_applicants)
UNION ALL
SELECT 'stg_applicants', 'consumer_id', 'not_null', (SELECT count(CASE WHEN consumer_id IS NULL THEN 1 END) FROM stg_applicants)
UNION ALL
SELECT 'stg_events', 'event_id', 'not_null', (SELECT count(CASE WHEN event_id IS NULL THEN 1 END) FROM stg_events)
UNION ALL
SELECT 'stg_events', 'event_alias', 'not_null', (SELECT count(CASE WHEN event_alias IS NULL THEN 1 END) FROM stg_events)
UNION ALL
SELECT 'mart_cohort_engagement', 'lender', 'not_null', (SELECT count(CASE WHEN lender IS NULL THEN 1 END) FROM mart_cohort_engagement)
UNION ALL
SELECT 'mart_cohort_engagement', 'cohort_month', 'not_null', (SELECT count(CASE WHEN cohort_month IS NULL THEN 1 END) FROM mart_cohort_engagement)
UNION ALL
SELECT 'mart_cohort_engagement', 'total_mortgages', 'not_null', (SELECT count(CASE WHEN total_mortgages IS NULL THEN 1 END) FROM mart_cohort_engagement)
UNION ALL
SELECT 'mart_cohort_summary', 'cohort_month', 'not_null', (SELECT count(CASE WHEN cohort_month IS NULL THEN 1 END) FROM mart_cohort_summary)
UNION ALL
SELECT 'mart_cohort_summary', 'total_mortgages', 'not_null', (SELECT count(CASE WHEN total_mortgages IS NULL THEN 1 END) FROM mart_cohort_summary)
UNION ALL
SELECT 'mart_mortgage_detail', 'mortgage_id', 'not_null', (SELECT count(CASE WHEN mortgage_id IS NULL THEN 1 END) FROM mart_mortgage_detail)
UNION ALL
SELECT 'mart_mortgage_detail', 'lender', 'not_null', (SELECT count(CASE WHEN lender IS NULL THEN 1 END) FROM mart_mortgage_detail)
UNION ALL
SELECT 'mart_mortgage_detail', 'cohort_month', 'not_null', (SELECT count(CASE WHEN cohort_month IS NULL THEN 1 END) FROM mart_mortgage_detail)
UNION ALL
SELECT 'stg_mortgages', 'mortgage_state', 'accepted_values', (SELECT count(DISTINCT mortgage_state) FROM stg_mortgages WHERE mortgage_state IS NOT NULL AND mortgage_state NOT IN ('open', 'switched', 'redeemed'))
UNION ALL
SELECT 'mart_mortgage_detail', 'mortgage_state', 'accepted_values', (SELECT count(DISTINCT mortgage_state) FROM mart_mortgage_detail WHERE mortgage_state IS NOT NULL AND mortgage_state NOT IN ('open', 'switched', 'redeemed'))
UNION ALL
SELECT 'stg_applicants', 'mortgage_id', 'relationships', (SELECT count(*) FROM stg_applicants c WHERE c.mortgage_id IS NOT NULL AND c.mortgage_id NOT IN (SELECT mortgage_id FROM stg_mortgages WHERE mortgage_id IS NOT NULL))
UNION ALL
SELECT 'stg_events', 'mortgage_id', 'relationships', (SELECT count(*) FROM stg_events c WHERE c.mortgage_id IS NOT NULL AND c.mortgage_id NOT IN (SELECT mortgage_id FROM stg_mortgages WHERE mortgage_id IS NOT NULL))
UNION ALL
SELECT 'stg_events', 'event_date', 'no_engagement_before_first_email', (SELECT count(*) FROM check_no_engagement_before_first_email)
UNION ALL
SELECT 'int_mortgage_cohorts', 'cohort_month', 'single_cohort', (SELECT count(*) FROM check_single_cohort)
)
