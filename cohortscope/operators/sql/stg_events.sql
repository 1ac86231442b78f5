SELECT event_id, consumer_id, mortgage_id, event_date, event_alias,
       CASE WHEN event_alias = 'email_sent' THEN 'communication'
            WHEN event_alias IN ('email_clicked', 'logged_in', 'subtopic_read', 'start_review', 'intent') THEN 'engagement'
            ELSE 'unknown' END AS event_category,
       coalesce(event_alias IS NOT NULL AND event_alias <> 'email_sent' AND mortgage_id IS NULL, false) AS dq_engagement_no_mortgage
FROM (
    SELECT event_id,
           event_consumer_id AS consumer_id,
           event_mortgage_id AS mortgage_id,
           CAST(event_created_date AS DATE) AS event_date,
           replace(event_alias, '-', '_') AS event_alias
    FROM consumer_events
)
