-- uses: stg_mortgages
WITH o AS (
    SELECT count(*) AS n,
           count(CASE WHEN expiry_date <= DATE '2026-06-12' THEN 1 END) AS post,
           count(CASE WHEN expiry_date > DATE '2026-06-12' THEN 1 END) AS pre
    FROM stg_mortgages
    WHERE mortgage_state = 'open'
)
SELECT 'post-expiry (SVR rollover)' AS expiry_status, CAST(post AS BIGINT) AS open_mortgages,
       CAST(100 * post AS DOUBLE) / NULLIF(n, 0) AS pct_of_open, CAST(post AS BIGINT) AS flagged_mortgages
FROM o
UNION ALL
SELECT 'pre-expiry (outcome pending)', CAST(n - post AS BIGINT),
       CAST(100 * (n - post) AS DOUBLE) / NULLIF(n, 0), CAST(pre AS BIGINT)
FROM o
