-- uses: signal_base
SELECT date_diff('month', first_email_date, expiry_date)::INTEGER AS months_to_expiry,
       count(*) AS total_mortgages,
       count(*) FILTER (had_intent = 1) AS total_intent,
       count(*) FILTER (mortgage_state = 'switched') AS total_switched,
       count(*) FILTER (mortgage_state = 'redeemed') AS total_redeemed,
       count(*) FILTER (mortgage_state = 'open') AS total_open,
       100 * total_intent / count(*) AS intent_rate,
       100 * total_switched / count(*) AS switch_rate,
       100 * total_redeemed / count(*) AS redemption_rate
FROM signal_base
WHERE in_cohort = 1
GROUP BY 1
