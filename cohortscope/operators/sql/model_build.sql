-- uses: stg_mortgages, stg_applicants, stg_events, mortgage_cohorts, engagement_spine, engagement_funnel, mart_cohort_engagement, mart_cohort_summary, mart_mortgage_detail
SELECT 'stg_mortgages' AS model_name, count(*) AS row_count FROM stg_mortgages
UNION ALL SELECT 'stg_applicants', count(*) FROM stg_applicants
UNION ALL SELECT 'stg_events', count(*) FROM stg_events
UNION ALL SELECT 'int_mortgage_cohorts', count(*) FROM mortgage_cohorts
UNION ALL SELECT 'int_engagement_spine', count(*) FROM engagement_spine
UNION ALL SELECT 'int_engagement_funnel', count(*) FROM engagement_funnel
UNION ALL SELECT 'mart_cohort_engagement', count(*) FROM mart_cohort_engagement
UNION ALL SELECT 'mart_cohort_summary', count(*) FROM mart_cohort_summary
UNION ALL SELECT 'mart_mortgage_detail', count(*) FROM mart_mortgage_detail
