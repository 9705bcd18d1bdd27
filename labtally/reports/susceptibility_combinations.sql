-- Every choice of one organism, sample, result and ward hit of an event.
WITH hits AS (${option_hits})
SELECT o.event, o.sourceid, o.startdate, deid, categorycomboid,
       [s.option, r.option, w.option] AS options
FROM (${tagged_organism_hits}) AS o
JOIN hits AS s ON s.event = o.event AND s.role = 'sample'
JOIN hits AS r ON r.event = o.event AND r.role = 'result'
JOIN hits AS w ON w.event = o.event AND w.role = 'ward'
WHERE by_antibiotic
