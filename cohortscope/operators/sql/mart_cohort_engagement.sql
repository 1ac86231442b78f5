-- uses: mart_mortgage_detail
SELECT lender, cohort_month,
       count(DISTINCT mortgage_id) AS total_mortgages,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (sum(engaged_month_1)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS engagement_rate_m1,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (sum(engaged_month_2)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS engagement_rate_m2,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (sum(engaged_month_3)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS engagement_rate_m3,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (sum(engaged_m1_to_m3)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS engagement_rate_m1_to_m3,
       CAST(coalesce(sum(reached_email_clicked), 0) AS BIGINT) AS mortgages_clicked,
       CAST(coalesce(sum(reached_logged_in), 0) AS BIGINT) AS mortgages_logged_in,
       CAST(coalesce(sum(reached_subtopic_read), 0) AS BIGINT) AS mortgages_subtopic_read,
       CAST(coalesce(sum(reached_start_review), 0) AS BIGINT) AS mortgages_start_review,
       CAST(coalesce(sum(reached_intent), 0) AS BIGINT) AS mortgages_intent,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (sum(had_intent)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS intent_rate,
       CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT) AS total_switched,
       CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT) AS total_redeemed,
       CAST(count(CASE WHEN mortgage_state = 'open' THEN 1 END) AS BIGINT) AS total_open,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS switch_rate,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS redemption_rate
FROM mart_mortgage_detail
GROUP BY lender, cohort_month
