-- uses: stg_events
SELECT mortgage_id,
       min(event_date) AS first_email_date,
       CAST(date_trunc('month', min(event_date)) AS DATE) AS cohort_month
FROM stg_events
WHERE event_alias = 'email_sent' AND mortgage_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY mortgage_id
