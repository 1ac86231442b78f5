-- uses: stg_events
SELECT * FROM stg_events
