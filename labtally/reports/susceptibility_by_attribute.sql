-- Monthly antibiotic results per organism and sample, mapped through tags.
WITH hits AS (${option_hits}), combinations AS (
    SELECT o.sourceid, o.startdate, deid, categorycomboid, [s.option, r.option] AS options
    FROM (${tagged_organism_hits}) AS o
    JOIN hits AS s ON s.event = o.event AND s.role = 'sample'
    JOIN hits AS r ON r.event = o.event AND r.role = 'result'
    WHERE by_antibiotic AND categorycomboid <> 102161
), contributions AS (${matched_combinations})
SELECT * FROM (${monthly_report})
