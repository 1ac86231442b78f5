-- uses: universe_waterfall, intent_switch_rate, intent_odds_ratio, timing_outcome_rates, lender_outcomes
SELECT 'total_mortgages' AS metric, (SELECT CAST(mortgage_count AS DOUBLE) FROM universe_waterfall WHERE step = 1) AS value
UNION ALL SELECT 'emailed_mortgages', (SELECT CAST(mortgage_count AS DOUBLE) FROM universe_waterfall WHERE step = 4)
UNION ALL SELECT 'emailed_pct', (SELECT pct_of_total FROM universe_waterfall WHERE step = 4)
UNION ALL SELECT 'switch_rate_with_intent', (SELECT switch_rate FROM intent_switch_rate WHERE had_intent = 1)
UNION ALL SELECT 'switch_rate_without_intent', (SELECT switch_rate FROM intent_switch_rate WHERE had_intent = 0)
UNION ALL SELECT 'intent_odds_ratio', (SELECT odds_ratio FROM intent_odds_ratio)
UNION ALL SELECT 'm1_engaged_switch_rate', (SELECT switch_rate FROM timing_outcome_rates WHERE month = 'Month 1' AND engaged = 'Engaged')
UNION ALL SELECT 'm1_not_engaged_switch_rate', (SELECT switch_rate FROM timing_outcome_rates WHERE month = 'Month 1' AND engaged = 'Not engaged')
UNION ALL SELECT 'switch_rate:' || lender, switch_rate FROM lender_outcomes WHERE NOT is_total AND lender IS NOT NULL
