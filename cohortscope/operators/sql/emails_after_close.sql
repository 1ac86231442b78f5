-- uses: stg_events, mortgage_state_history
SELECT DISTINCT e.event_id, e.mortgage_id, e.consumer_id, e.event_date, h.state, h.valid_from AS closed_since,
       CAST(e.event_date - h.valid_from AS INTEGER) AS days_since_close
FROM stg_events e JOIN mortgage_state_history h USING (mortgage_id)
WHERE e.event_alias = 'email_sent' AND h.state IN ('switched', 'redeemed')
  AND h.valid_from <= e.event_date AND (h.valid_to IS NULL OR h.valid_to > e.event_date)
