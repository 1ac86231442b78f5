-- uses: signal_base
WITH v AS (
    SELECT days_to_intent AS x FROM signal_base WHERE had_intent = 1 AND days_to_intent IS NOT NULL
),
o AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM v),
s AS (SELECT count(*) AS n FROM v),
q AS (SELECT CAST(0.5 AS DOUBLE) AS quantile UNION ALL SELECT CAST(0.9 AS DOUBLE)),
h AS (SELECT q.quantile, (s.n - 1) * q.quantile AS h, s.n FROM q CROSS JOIN s)
SELECT h.quantile,
       CASE WHEN h.n > 0 THEN
           (SELECT x FROM o WHERE o.i = floor(h.h))
           + (h.h - floor(h.h)) * ((SELECT x FROM o WHERE o.i = ceil(h.h)) - (SELECT x FROM o WHERE o.i = floor(h.h)))
       END AS value,
       h.n
FROM h
