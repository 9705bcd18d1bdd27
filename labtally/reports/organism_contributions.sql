-- Every choice of one organism, sample and ward hit of an event, once per cell it counts in.
WITH hits AS (${option_hits}), combinations AS (
    SELECT o.event, o.sourceid, o.startdate, deid, categorycomboid, [s.option, w.option] AS options
    FROM (${tagged_organism_hits}) AS o
    JOIN hits AS s ON s.event = o.event AND s.role = 'sample'
    JOIN hits AS w ON w.event = o.event AND w.role = 'ward'
    WHERE NOT by_antibiotic
)
SELECT * FROM (${matched_combinations})
