-- uses: signal_base
WITH s AS (
    SELECT count(*) AS n,
           coalesce(sum(reached_email_sent), 0) AS r1, coalesce(sum(reached_email_clicked), 0) AS r2,
           coalesce(sum(reached_logged_in), 0) AS r3, coalesce(sum(reached_subtopic_read), 0) AS r4,
           coalesce(sum(reached_start_review), 0) AS r5, coalesce(sum(reached_intent), 0) AS r6
    FROM signal_base
    WHERE in_cohort = 1
),
g AS (
    SELECT 1 AS stage_order, 'email_sent' AS stage, 'Email sent' AS label, r1 AS cnt, CAST(NULL AS BIGINT) AS prev, n FROM s
    UNION ALL SELECT 2, 'email_clicked', 'Clicked email', r2, r1, n FROM s
    UNION ALL SELECT 3, 'logged_in', 'Logged in', r3, r2, n FROM s
    UNION ALL SELECT 4, 'subtopic_read', 'Read content', r4, r3, n FROM s
    UNION ALL SELECT 5, 'start_review', 'Started review', r5, r4, n FROM s
    UNION ALL SELECT 6, 'intent', 'Showed intent', r6, r5, n FROM s
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, label,
       CAST(cnt AS BIGINT) AS mortgage_count,
       CAST(100 * cnt AS DOUBLE) / NULLIF(n, 0) AS pct_of_cohort,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN (CAST(cnt AS DOUBLE) / prev - 1) * 100 END AS stage_to_stage,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (1 - CAST(cnt AS DOUBLE) / prev) * 100 END AS drop_pct
FROM g
