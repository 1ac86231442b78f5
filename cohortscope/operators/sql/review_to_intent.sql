WITH acts AS (
    SELECT event_consumer_id AS consumer_id, event_created_date AS t, replace(event_alias, '-', '_') AS stage
    FROM consumer_events WHERE event_consumer_id IS NOT NULL AND event_created_date IS NOT NULL
), reviews AS (SELECT consumer_id, min(t) AS first_review FROM acts WHERE stage = 'start_review' GROUP BY 1),
people AS (
    SELECT consumer_id, first_review, count(CASE WHEN stage = 'intent' THEN 1 END) AS intents,
           min(CASE WHEN stage = 'intent' AND t > first_review THEN t END) AS next_intent
    FROM acts LEFT JOIN reviews USING (consumer_id) WHERE stage IN ('start_review', 'intent') GROUP BY 1, 2
)
SELECT consumer_id, first_review, next_intent,
       CASE WHEN first_review IS NULL THEN 'intent_only' WHEN next_intent IS NOT NULL THEN 'review_then_intent'
            WHEN intents > 0 THEN 'intent_before_review' ELSE 'review_only' END AS path,
       (epoch_us(next_intent) - epoch_us(first_review)) / 3.6e9 AS hours_to_intent,
       consumer_id IN (
           SELECT applicant_consumer_id FROM applicants JOIN mortgages ON mortgage_id = applicant_mortgage_id
           WHERE mortgage_state = 'switched' AND applicant_consumer_id IS NOT NULL
       ) AS has_switched
FROM people
