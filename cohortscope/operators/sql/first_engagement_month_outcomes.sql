-- uses: engagement_timing_flags
WITH grouped AS (
    SELECT coalesce(list_position([engaged_m1, engaged_m2, engaged_m3], 1), 0) AS g, had_intent, mortgage_state AS state
    FROM engagement_timing_flags JOIN mortgages USING (mortgage_id)
)
SELECT i::INTEGER AS first_engaged_month, count(g) AS total_mortgages,
       count(*) FILTER (had_intent = 1) AS total_intent,
       count(*) FILTER (state = 'switched') AS total_switched,
       count(*) FILTER (state = 'redeemed') AS total_redeemed,
       count(*) FILTER (state = 'open') AS total_open,
       100 * count(*) FILTER (had_intent = 1) / nullif(count(g), 0) AS intent_rate,
       100 * count(*) FILTER (state = 'switched') / nullif(count(g), 0) AS switch_rate,
       100 * count(*) FILTER (state = 'redeemed') / nullif(count(g), 0) AS redemption_rate
FROM range(4) r(i) LEFT JOIN grouped ON g = i
GROUP BY i
