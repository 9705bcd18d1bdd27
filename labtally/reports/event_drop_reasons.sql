-- Why events are missing from the main report.
WITH filled AS (
    SELECT event, list(role) AS filled FROM (${recorded_texts}) GROUP BY event
), mapped AS (
    SELECT event, list(role) AS mapped
    FROM (
        SELECT event, role FROM (${option_hits})
        UNION
        SELECT event, role FROM (${tagged_organism_hits}) WHERE by_antibiotic
    )
    GROUP BY event
), assessed AS (
    SELECT sourceid, startdate, coalesce(filled, []) AS filled,
           [axis FOR axis IN ['organism', 'sample', 'ward', 'result']
            IF NOT list_contains(coalesce(mapped, []), axis)][1] AS gap,
           event IN (SELECT event FROM (${susceptibility_contributions})) AS is_counted
    FROM (${placed_events}) LEFT JOIN filled USING (event) LEFT JOIN mapped USING (event)
)
SELECT sourceid, startdate,
       CASE WHEN gap IS NOT NULL THEN if(list_contains(filled, gap), 'unmapped_', 'no_') || gap
            WHEN is_counted THEN 'counted'
            ELSE 'no_cell' END AS reason,
       count(*) AS events
FROM assessed
GROUP BY ALL
