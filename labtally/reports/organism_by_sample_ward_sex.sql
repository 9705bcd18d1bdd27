-- Monthly organisms by sample, ward and sex.
WITH hits AS (${option_hits}), combinations AS (
    SELECT o.sourceid, o.startdate, deid, categorycomboid, [s.option, w.option, x.option] AS options
    FROM (${tagged_organism_hits}) AS o
    JOIN hits AS s ON s.event = o.event AND s.role = 'sample'
    JOIN hits AS w ON w.event = o.event AND w.role = 'ward'
    JOIN hits AS x ON x.event = o.event AND x.role = 'sex'
    WHERE NOT by_antibiotic
), contributions AS (${matched_combinations})
SELECT * FROM (${monthly_report})
