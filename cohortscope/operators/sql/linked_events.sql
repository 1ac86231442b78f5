-- uses: stg_events, links, mortgage_cohorts
SELECT c.mortgage_id, e.consumer_id, e.event_id, e.event_alias, e.event_category, e.event_date,
       c.first_email_date, c.cohort_month,
       CAST((year(e.event_date) - year(c.first_email_date)) * 12
            + month(e.event_date) - month(c.first_email_date) + 1 AS INTEGER) AS months_since_start
FROM stg_events e
JOIN links l ON l.consumer_id = e.consumer_id
JOIN mortgage_cohorts c ON c.mortgage_id = l.mortgage_id
WHERE e.event_date IS NOT NULL AND c.first_email_date IS NOT NULL
