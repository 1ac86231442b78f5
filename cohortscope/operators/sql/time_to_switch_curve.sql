-- uses: mortgage_cohorts
WITH last_change AS (
    SELECT changed_mortgage_id AS mortgage_id, last(new_state ORDER BY changed_date, change_id) AS state,
           max(changed_date) AS changed_date
    FROM mortgage_state_changes
    WHERE changed_mortgage_id IS NOT NULL AND changed_date <= DATE '2026-06-12'
    GROUP BY ALL
), watched AS (
    SELECT lender, coalesce(state = 'switched', false) AS has_switched,
           CASE WHEN l.mortgage_id IS NULL OR state = 'open' THEN DATE '2026-06-12' ELSE changed_date END - first_email_date AS day
    FROM mortgage_cohorts c LEFT JOIN last_change l USING (mortgage_id)
    WHERE first_email_date IS NOT NULL
), steps AS (
    SELECT s.lender, CAST(s.day AS INTEGER) AS day,
           (SELECT count(*) FROM watched w WHERE w.lender IS NOT DISTINCT FROM s.lender AND w.day >= s.day) AS at_risk,
           count(*) AS switched
    FROM watched s WHERE has_switched AND day >= 0 GROUP BY ALL
)
SELECT lender, day, at_risk, switched, product(1 - switched / at_risk) OVER (PARTITION BY lender ORDER BY day) AS survival FROM steps
