-- Monthly organisms by sample, mapped by code.
WITH sample_cells AS (
    SELECT DISTINCT categoryoptioncomboid, categoryoptionid AS option
    FROM categoryoptioncombos_categoryoptions
    WHERE categoryoptioncomboid IN (
        SELECT categoryoptioncomboid FROM categorycombos_optioncombos WHERE categorycomboid = 102161
        INTERSECT
        SELECT categoryoptioncomboid FROM categoryoptioncombo
    )
), contributions AS (
    SELECT o.sourceid, o.startdate, dataelementid AS deid, categoryoptioncomboid
    FROM (${recorded_texts}) AS o
    JOIN dataelement ON code = o.value
    JOIN (${option_hits}) AS s ON s.event = o.event AND s.role = 'sample'
    JOIN sample_cells USING (option)
    WHERE o.role = 'organism'
)
SELECT * FROM (${monthly_report})
