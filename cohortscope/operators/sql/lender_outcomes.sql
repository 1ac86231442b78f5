-- uses: adhoc_cohort
SELECT lender, false AS is_total,
       CAST(count(*) AS BIGINT) AS total_mortgages,
       CAST(count(CASE WHEN mortgage_state = 'open' THEN 1 END) AS BIGINT) AS total_open,
       CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT) AS total_switched,
       CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT) AS total_redeemed,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'open' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS open_rate,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS switch_rate,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS redemption_rate
FROM adhoc_cohort
GROUP BY lender
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS lender, true AS is_total,
       CAST(count(*) AS BIGINT) AS total_mortgages,
       CAST(count(CASE WHEN mortgage_state = 'open' THEN 1 END) AS BIGINT) AS total_open,
       CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT) AS total_switched,
       CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT) AS total_redeemed,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'open' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS open_rate,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'switched' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS switch_rate,
       CASE WHEN count(*) > 0 THEN CAST((2000 * (CAST(count(CASE WHEN mortgage_state = 'redeemed' THEN 1 END) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS redemption_rate
FROM adhoc_cohort
