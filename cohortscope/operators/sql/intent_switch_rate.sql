-- uses: signal_base
SELECT had_intent,
       CASE WHEN had_intent = 1 THEN 'Showed intent' ELSE 'No intent signal' END AS label,
       CAST(sum(is_switched) AS BIGINT) AS switched,
       count(*) AS total,
       CAST(100 * sum(is_switched) AS DOUBLE) / count(*) AS switch_rate
FROM signal_base
GROUP BY had_intent
