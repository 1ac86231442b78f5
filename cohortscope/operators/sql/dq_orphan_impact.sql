WITH orphans AS (
    SELECT a.* FROM applicants a
    WHERE a.applicant_mortgage_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM mortgages m WHERE m.mortgage_id = a.applicant_mortgage_id)
),
attached AS (
    SELECT DISTINCT a.applicant_consumer_id FROM applicants a
    JOIN mortgages m ON m.mortgage_id = a.applicant_mortgage_id
    WHERE a.applicant_consumer_id IS NOT NULL
),
engaged AS (
    SELECT DISTINCT event_consumer_id FROM consumer_events
    WHERE replace(event_alias, '-', '_') IN ('email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent')
      AND event_consumer_id IS NOT NULL
),
stranded AS (
    SELECT DISTINCT o.applicant_consumer_id FROM orphans o
    WHERE o.applicant_consumer_id IS NOT NULL
      AND o.applicant_consumer_id NOT IN (SELECT applicant_consumer_id FROM attached)
      AND o.applicant_consumer_id IN (SELECT event_consumer_id FROM engaged)
)
SELECT (SELECT count(*) FROM orphans) AS orphan_applicants,
       CAST(100 * (SELECT count(*) FROM orphans) AS DOUBLE) / NULLIF((SELECT count(*) FROM applicants), 0) AS orphan_pct,
       (SELECT count(*) FROM stranded) AS orphan_consumers_with_engagement
