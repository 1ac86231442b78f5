WITH ids AS (
    SELECT mortgage_id AS id FROM mortgages UNION SELECT applicant_mortgage_id FROM applicants
    UNION SELECT event_mortgage_id FROM consumer_events UNION SELECT changed_mortgage_id FROM mortgage_state_changes
), a AS (SELECT applicant_mortgage_id AS id, count(*) AS n FROM applicants GROUP BY 1),
e AS (SELECT event_mortgage_id AS id, count(*) AS n FROM consumer_events GROUP BY 1),
c AS (
    SELECT changed_mortgage_id AS id, count(*) AS n, count(changed_date) AS dated,
           last(new_state ORDER BY changed_date NULLS FIRST, change_id) AS state
    FROM mortgage_state_changes GROUP BY 1
), met AS (
    SELECT ids.id, m.mortgage_id IS NOT NULL AS known, coalesce(a.n, 0) AS an, coalesce(e.n, 0) AS en, coalesce(c.n, 0) AS cn,
           m.mortgage_state AS recorded, CASE WHEN coalesce(c.dated, 0) = 0 THEN 'open' ELSE c.state END AS logged
    FROM ids LEFT JOIN mortgages m ON m.mortgage_id = ids.id LEFT JOIN a USING (id) LEFT JOIN e USING (id) LEFT JOIN c USING (id)
    WHERE ids.id IS NOT NULL
)
SELECT id AS mortgage_id, known AS in_mortgages, an AS applicant_rows, en AS event_rows, cn AS change_rows,
       recorded AS recorded_state, logged AS logged_state, known AND recorded IS DISTINCT FROM logged AS states_differ
FROM met
