WITH days AS (
    SELECT changed_mortgage_id AS mortgage_id, changed_date AS d, last(new_state ORDER BY change_id) AS state
    FROM mortgage_state_changes WHERE changed_mortgage_id IS NOT NULL AND changed_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT mortgage_id, NULL, 'open'
    FROM (SELECT mortgage_id FROM mortgages UNION SELECT changed_mortgage_id FROM mortgage_state_changes) WHERE mortgage_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mortgage_id ORDER BY d NULLS FIRST) AS n FROM days
), turns AS (
    SELECT a.mortgage_id, a.state, a.d FROM numbered a LEFT JOIN numbered b ON b.mortgage_id = a.mortgage_id AND b.n = a.n - 1
    WHERE a.n = 1 OR a.state IS DISTINCT FROM b.state
)
SELECT mortgage_id, state, d AS valid_from, lead(d) OVER w AS valid_to, lead(d) OVER w IS NULL AS is_current
FROM turns WINDOW w AS (PARTITION BY mortgage_id ORDER BY d NULLS FIRST)
