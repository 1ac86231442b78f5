-- uses: attributed_events
WITH consumers AS (
    SELECT event_consumer_id AS consumer_id FROM consumer_events UNION SELECT applicant_consumer_id FROM applicants
)
SELECT consumer_id, coalesce(e.n, 0) AS event_count, coalesce(l.n, 0) AS linked_mortgages,
       coalesce(a.n, 0) AS credited_rows, coalesce(l.n, 0) >= 2 AS multi_mortgage
FROM consumers
LEFT JOIN (SELECT event_consumer_id AS consumer_id, count(*) AS n FROM consumer_events GROUP BY 1) e USING (consumer_id)
LEFT JOIN (SELECT applicant_consumer_id AS consumer_id, count(DISTINCT applicant_mortgage_id) AS n FROM applicants GROUP BY 1) l USING (consumer_id)
LEFT JOIN (SELECT consumer_id, count(*) AS n FROM attributed_events GROUP BY 1) a USING (consumer_id)
WHERE consumer_id IS NOT NULL
