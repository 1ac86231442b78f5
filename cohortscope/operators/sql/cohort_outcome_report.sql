-- uses: adhoc_cohort
WITH reactions AS (
    SELECT applicant_mortgage_id AS mortgage_id,
           list(DISTINCT date_trunc('month', event_created_date)::DATE) AS active,
           list(DISTINCT date_trunc('month', event_created_date)::DATE) FILTER (lower(event_alias) = 'intent') AS wanting
    FROM consumer_events JOIN applicants ON applicant_consumer_id = event_consumer_id
    WHERE lower(event_alias) NOT IN ('email_sent', 'email-sent')
    GROUP BY ALL
),
per_group AS (
    SELECT lender, cohort_month, count(*) AS n,
           [count(*) FILTER (list_contains(active, cohort_month)),
            count(*) FILTER (list_contains(active, (cohort_month + INTERVAL 1 MONTH)::DATE)),
            count(*) FILTER (list_contains(active, (cohort_month + INTERVAL 2 MONTH)::DATE)),
            count(*) FILTER (list_has_any(active, span)),
            count(*) FILTER (list_has_any(wanting, span)),
            count(*) FILTER (mortgage_state = 'open'),
            count(*) FILTER (mortgage_state = 'switched'),
            count(*) FILTER (mortgage_state = 'redeemed')] AS k
    FROM (SELECT *, [(cohort_month + to_months(i))::DATE FOR i IN [0, 1, 2]] AS span
          FROM adhoc_cohort LEFT JOIN reactions USING (mortgage_id))
    GROUP BY lender, cohort_month
),
rated AS (
    SELECT *, [((2000 * x + n) // (2 * n))::DOUBLE / 10.0 FOR x IN k] AS pct FROM per_group
)
SELECT lender, cohort_month, n AS total_mortgages,
       pct[1] AS engagement_rate_m1, pct[2] AS engagement_rate_m2, pct[3] AS engagement_rate_m3,
       pct[4] AS engagement_rate_m1_to_m3, pct[5] AS intent_rate,
       k[6] AS total_open, k[7] AS total_switched, k[8] AS total_redeemed,
       pct[7] AS switch_rate, pct[8] AS redemption_rate
FROM rated
