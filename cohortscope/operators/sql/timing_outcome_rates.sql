-- uses: engagement_timing_flags
SELECT 'Month 1' AS month, 'Engaged' AS engaged, CAST(count(CASE WHEN engaged_m1 = 1 THEN 1 END) AS BIGINT) AS n,
       (CAST(sum(CASE WHEN engaged_m1 = 1 THEN had_intent END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m1 = 1 THEN 1 END), 0)) * 100 AS intent_rate,
       (CAST(sum(CASE WHEN engaged_m1 = 1 THEN is_switched END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m1 = 1 THEN 1 END), 0)) * 100 AS switch_rate
FROM engagement_timing_flags
UNION ALL
SELECT 'Month 1' AS month, 'Not engaged' AS engaged, CAST(count(CASE WHEN engaged_m1 = 0 THEN 1 END) AS BIGINT) AS n,
       (CAST(sum(CASE WHEN engaged_m1 = 0 THEN had_intent END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m1 = 0 THEN 1 END), 0)) * 100 AS intent_rate,
       (CAST(sum(CASE WHEN engaged_m1 = 0 THEN is_switched END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m1 = 0 THEN 1 END), 0)) * 100 AS switch_rate
FROM engagement_timing_flags
UNION ALL
SELECT 'Month 2' AS month, 'Engaged' AS engaged, CAST(count(CASE WHEN engaged_m2 = 1 THEN 1 END) AS BIGINT) AS n,
       (CAST(sum(CASE WHEN engaged_m2 = 1 THEN had_intent END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m2 = 1 THEN 1 END), 0)) * 100 AS intent_rate,
       (CAST(sum(CASE WHEN engaged_m2 = 1 THEN is_switched END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m2 = 1 THEN 1 END), 0)) * 100 AS switch_rate
FROM engagement_timing_flags
UNION ALL
SELECT 'Month 2' AS month, 'Not engaged' AS engaged, CAST(count(CASE WHEN engaged_m2 = 0 THEN 1 END) AS BIGINT) AS n,
       (CAST(sum(CASE WHEN engaged_m2 = 0 THEN had_intent END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m2 = 0 THEN 1 END), 0)) * 100 AS intent_rate,
       (CAST(sum(CASE WHEN engaged_m2 = 0 THEN is_switched END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m2 = 0 THEN 1 END), 0)) * 100 AS switch_rate
FROM engagement_timing_flags
UNION ALL
SELECT 'Month 3' AS month, 'Engaged' AS engaged, CAST(count(CASE WHEN engaged_m3 = 1 THEN 1 END) AS BIGINT) AS n,
       (CAST(sum(CASE WHEN engaged_m3 = 1 THEN had_intent END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m3 = 1 THEN 1 END), 0)) * 100 AS intent_rate,
       (CAST(sum(CASE WHEN engaged_m3 = 1 THEN is_switched END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m3 = 1 THEN 1 END), 0)) * 100 AS switch_rate
FROM engagement_timing_flags
UNION ALL
SELECT 'Month 3' AS month, 'Not engaged' AS engaged, CAST(count(CASE WHEN engaged_m3 = 0 THEN 1 END) AS BIGINT) AS n,
       (CAST(sum(CASE WHEN engaged_m3 = 0 THEN had_intent END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m3 = 0 THEN 1 END), 0)) * 100 AS intent_rate,
       (CAST(sum(CASE WHEN engaged_m3 = 0 THEN is_switched END) AS DOUBLE) / NULLIF(count(CASE WHEN engaged_m3 = 0 THEN 1 END), 0)) * 100 AS switch_rate
FROM engagement_timing_flags
