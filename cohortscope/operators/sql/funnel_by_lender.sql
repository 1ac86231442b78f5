-- uses: signal_base
WITH s AS (
    SELECT lender, count(*) AS n,
           coalesce(sum(reached_email_sent), 0) AS r1, coalesce(sum(reached_email_clicked), 0) AS r2,
           coalesce(sum(reached_logged_in), 0) AS r3, coalesce(sum(reached_subtopic_read), 0) AS r4,
           coalesce(sum(reached_start_review), 0) AS r5, coalesce(sum(reached_intent), 0) AS r6
    FROM signal_base
    WHERE in_cohort = 1 AND lender IS NOT NULL
    GROUP BY lender
),
g AS (
    SELECT lender, 1 AS stage_order, 'email_sent' AS stage, r1 AS cnt, n FROM s
    UNION ALL SELECT lender, 2, 'email_clicked', r2, n FROM s
    UNION ALL SELECT lender, 3, 'logged_in', r3, n FROM s
    UNION ALL SELECT lender, 4, 'subtopic_read', r4, n FROM s
    UNION ALL SELECT lender, 5, 'start_review', r5, n FROM s
    UNION ALL SELECT lender, 6, 'intent', r6, n FROM s
)
SELECT lender, CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(cnt AS BIGINT) AS mortgage_count,
       CAST(100 * cnt AS DOUBLE) / NULLIF(n, 0) AS pct_of_lender
FROM g
