-- Recorded texts that no metadata maps.
SELECT role AS axis, field AS dataelementid, value, count(DISTINCT event) AS events,
       count(DISTINCT sourceid) AS sites,
       min(executiondate) AS first_seen, max(executiondate) AS last_seen
FROM (${recorded_texts})
ANTI JOIN (${option_hits}) USING (role, field, value)
ANTI JOIN (${tagged_organism_hits}) USING (role, field, value)
WHERE role IN ('organism', 'sample', 'ward', 'result')
GROUP BY ALL
