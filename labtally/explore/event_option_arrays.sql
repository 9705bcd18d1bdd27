-- The sample, result and ward option triples of each event.
WITH hits AS (${option_hits})
SELECT s.event AS programstageinstanceid,
       concat_ws(',', s.option, r.option, w.option) AS option_ids, count(*) AS combinations
FROM hits AS s
JOIN hits AS r ON r.event = s.event AND r.role = 'result'
JOIN hits AS w ON w.event = s.event AND w.role = 'ward'
WHERE s.role = 'sample'
GROUP BY ALL
