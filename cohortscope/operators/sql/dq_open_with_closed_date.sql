WITH hits AS (
    SELECT mortgage_id, firm_alias, mortgage_state, mortgage_closed_date
    FROM mortgages
    WHERE mortgage_state = 'open' AND mortgage_closed_date IS NOT NULL
)
SELECT h.*, (SELECT count(*) FROM hits) AS violation_count,
       CAST(100 * (SELECT count(*) FROM hits) AS DOUBLE) / (SELECT count(*) FROM mortgages) AS pct_of_mortgages
FROM hits h
