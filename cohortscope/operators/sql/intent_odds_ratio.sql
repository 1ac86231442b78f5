-- uses: signal_base
WITH a AS (
    SELECT count(CASE WHEN had_intent = 1 THEN 1 END) AS n1, count(CASE WHEN had_intent = 1 AND is_switched = 1 THEN 1 END) AS s1,
           count(CASE WHEN had_intent = 0 THEN 1 END) AS n0, count(CASE WHEN had_intent = 0 AND is_switched = 1 THEN 1 END) AS s0
    FROM signal_base
),
r AS (
    SELECT CAST(s1 AS DOUBLE) / NULLIF(n1, 0) AS r1, CAST(s0 AS DOUBLE) / NULLIF(n0, 0) AS r0 FROM a
)
SELECT r1 AS rate_with_intent, r0 AS rate_without_intent,
       (r1 / NULLIF(1 - r1, 0)) / NULLIF(r0 / NULLIF(1 - r0, 0), 0) AS odds_ratio
FROM r
