WITH ev AS (
    SELECT event_consumer_id AS consumer_id, event_mortgage_id AS mortgage_id, event_created_date AS ts,
           replace(lower(event_alias), '-', '_') AS alias
    FROM consumer_events
),
fe AS (
    SELECT mortgage_id, min(ts) AS first_ts
    FROM ev
    WHERE alias = 'email_sent' AND mortgage_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY mortgage_id
)
SELECT m.mortgage_id, m.firm_alias AS lender, m.mortgage_state,
       CAST(fe.first_ts AS DATE) AS first_email_date,
       CAST(date_trunc('month', fe.first_ts) AS DATE) AS cohort_month
FROM mortgages m
JOIN fe ON fe.mortgage_id = m.mortgage_id
