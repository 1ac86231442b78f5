WITH hits AS (SELECT event_alias FROM consumer_events WHERE contains(event_alias, '-'))
SELECT event_alias, count(*) AS alias_count, (SELECT count(*) FROM hits) AS total_hyphenated
FROM hits
GROUP BY event_alias
