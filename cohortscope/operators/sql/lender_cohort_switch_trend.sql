-- uses: mortgage_cohorts
WITH dates AS (
    SELECT least(last_day(d::DATE), DATE '2026-06-12') AS as_of_date
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(d)
), dated AS (
    SELECT c.mortgage_id, lender, cohort_month, as_of_date, expiry_date IS NULL OR expiry_date > as_of_date AS running,
           CASE WHEN count(s.change_id) = 0 THEN 'open'
                ELSE last(s.new_state ORDER BY s.changed_date, s.change_id) END AS state
    FROM mortgage_cohorts c
    JOIN dates ON as_of_date >= cohort_month
    LEFT JOIN mortgage_state_changes s ON s.changed_mortgage_id = c.mortgage_id AND s.changed_date <= as_of_date
    GROUP BY ALL
), totals AS (
    SELECT lender, cohort_month, as_of_date, date_diff('month', cohort_month, as_of_date)::INTEGER + 1 AS months_since_start,
           count(*) AS n,
           count(*) FILTER (state = 'switched') AS s, count(*) FILTER (state = 'redeemed') AS r,
           count(*) FILTER (state = 'open') AS o, count(*) FILTER (state = 'open' AND running) AS p
    FROM dated GROUP BY ALL
)
SELECT lender, cohort_month, as_of_date, months_since_start, n AS total_mortgages,
       s AS total_switched, r AS total_redeemed, o AS total_open, p AS total_pending,
       (2000 * s + n) // (2 * n) / 10.0 AS switch_rate, (2000 * r + n) // (2 * n) / 10.0 AS redemption_rate,
       (2000 * o + n) // (2 * n) / 10.0 AS open_rate, (2000 * p + n) // (2 * n) / 10.0 AS pending_rate
FROM totals
