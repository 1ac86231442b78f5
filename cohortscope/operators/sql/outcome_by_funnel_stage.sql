-- uses: signal_base
WITH b AS (SELECT * FROM signal_base WHERE mortgage_state IS NOT NULL),
st AS (SELECT funnel_stage_reached, count(*) AS total FROM b GROUP BY funnel_stage_reached),
t AS (SELECT DISTINCT mortgage_state FROM b),
c AS (SELECT funnel_stage_reached, mortgage_state, count(*) AS n FROM b GROUP BY funnel_stage_reached, mortgage_state)
SELECT st.funnel_stage_reached,
       ['No engagement', 'Email sent', 'Clicked email', 'Logged in', 'Read content', 'Started review', 'Showed intent'][st.funnel_stage_reached + 1] AS funnel_stage_label,
       t.mortgage_state,
       CAST(coalesce(c.n, 0) AS BIGINT) AS mortgages,
       CAST(100 * coalesce(c.n, 0) AS DOUBLE) / st.total AS row_pct
FROM st
CROSS JOIN t
LEFT JOIN c ON c.funnel_stage_reached = st.funnel_stage_reached AND c.mortgage_state = t.mortgage_state
