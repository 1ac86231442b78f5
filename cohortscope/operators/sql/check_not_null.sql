-- uses: stg_mortgages, stg_applicants, stg_events, mart_cohort_engagement, mart_cohort_summary, mart_mortgage_detail
SELECT * FROM (
SELECT 'stg_mortgages' AS model, 'mortgage_id' AS column_name, CAST(count(CASE WHEN mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM stg_mortgages
UNION ALL
SELECT 'stg_applicants' AS model, 'applicant_id' AS column_name, CAST(count(CASE WHEN applicant_id IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM stg_applicants
UNION ALL
SELECT 'stg_applicants' AS model, 'mortgage_id' AS column_name, CAST(count(CASE WHEN mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM stg_applicants
UNION ALL
SELECT 'stg_applicants' AS model, 'consumer_id' AS column_name, CAST(count(CASE WHEN consumer_id IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM stg_applicants
UNION ALL
SELECT 'stg_events' AS model, 'event_id' AS column_name, CAST(count(CASE WHEN event_id IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM stg_events
UNION ALL
SELECT 'stg_events' AS model, 'event_alias' AS column_name, CAST(count(CASE WHEN event_alias IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM stg_events
UNION ALL
SELECT 'mart_cohort_engagement' AS model, 'lender' AS column_name, CAST(count(CASE WHEN lender IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_cohort_engagement
UNION ALL
SELECT 'mart_cohort_engagement' AS model, 'cohort_month' AS column_name, CAST(count(CASE WHEN cohort_month IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_cohort_engagement
UNION ALL
SELECT 'mart_cohort_engagement' AS model, 'total_mortgages' AS column_name, CAST(count(CASE WHEN total_mortgages IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_cohort_engagement
UNION ALL
SELECT 'mart_cohort_summary' AS model, 'cohort_month' AS column_name, CAST(count(CASE WHEN cohort_month IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_cohort_summary
UNION ALL
SELECT 'mart_cohort_summary' AS model, 'total_mortgages' AS column_name, CAST(count(CASE WHEN total_mortgages IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_cohort_summary
UNION ALL
SELECT 'mart_mortgage_detail' AS model, 'mortgage_id' AS column_name, CAST(count(CASE WHEN mortgage_id IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_mortgage_detail
UNION ALL
SELECT 'mart_mortgage_detail' AS model, 'lender' AS column_name, CAST(count(CASE WHEN lender IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_mortgage_detail
UNION ALL
SELECT 'mart_mortgage_detail' AS model, 'cohort_month' AS column_name, CAST(count(CASE WHEN cohort_month IS NULL THEN 1 END) AS BIGINT) AS null_rows FROM mart_mortgage_detail
)
WHERE null_rows > 0
