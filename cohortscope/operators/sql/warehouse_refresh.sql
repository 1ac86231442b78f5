-- uses: seed_load, model_build, quality_report
SELECT relation_name, relation_type, row_count, count(model) AS checks_run, count(CASE WHEN NOT passed THEN 1 END) AS checks_failed
FROM (
    SELECT table_name AS relation_name, 'seed' AS relation_type, row_count FROM seed_load
    UNION ALL SELECT model_name, 'model', row_count FROM model_build
)
LEFT JOIN quality_report ON model = relation_name
GROUP BY ALL
