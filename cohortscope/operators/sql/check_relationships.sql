-- uses: stg_mortgages, stg_applicants, stg_events
SELECT 'stg_applicants' AS model, a.mortgage_id, count(*) AS child_rows
FROM stg_applicants a
WHERE a.mortgage_id IS NOT NULL AND a.mortgage_id NOT IN (SELECT mortgage_id FROM stg_mortgages WHERE mortgage_id IS NOT NULL)
GROUP BY a.mortgage_id
UNION ALL
SELECT 'stg_events', e.mortgage_id, count(*)
FROM stg_events e
WHERE e.mortgage_id IS NOT NULL AND e.mortgage_id NOT IN (SELECT mortgage_id FROM stg_mortgages WHERE mortgage_id IS NOT NULL)
GROUP BY e.mortgage_id
