-- uses: signal_base
WITH v AS (
    SELECT days_to_intent AS x FROM signal_base WHERE had_intent = 1 AND days_to_intent IS NOT NULL
),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
b AS (
    SELECT CASE WHEN s.hi = s.lo THEN 20 ELSE least((40 * (v.x - s.lo)) // (s.hi - s.lo), 39) END AS bin
    FROM v CROSS JOIN s
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(40))
SELECT g.bin,
       CASE WHEN s.hi = s.lo THEN s.lo - 0.5 ELSE CAST(s.lo AS DOUBLE) END
         + g.bin * (CASE WHEN s.hi = s.lo THEN 1.0 ELSE CAST(s.hi - s.lo AS DOUBLE) END) / 40 AS bin_start,
       CASE WHEN s.hi = s.lo THEN s.lo - 0.5 ELSE CAST(s.lo AS DOUBLE) END
         + (g.bin + 1) * (CASE WHEN s.hi = s.lo THEN 1.0 ELSE CAST(s.hi - s.lo AS DOUBLE) END) / 40 AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS mortgages
FROM g
CROSS JOIN s
LEFT JOIN c ON c.bin = g.bin
WHERE s.n > 0
