-- Monthly antibiotic results per organism and sample, mapped through the shape of codes.
WITH texts AS (${recorded_texts}), coded AS (
    SELECT event, role, categoryoptionid AS option
    FROM texts JOIN dataelementcategoryoption
      ON code = if(role = 'result', coalesce(field_code, '') || '_' || value[1], value)
), combinations AS (
    SELECT sourceid, startdate, dataelementid AS deid, categorycomboid,
           [s.option, r.option] AS options
    FROM texts AS o
    JOIN dataelement ON code[1:3] = o.value AND length(code) > 2 AND ends_with(code, 'AW')
    JOIN coded AS s ON s.event = o.event AND s.role = 'sample'
    JOIN coded AS r ON r.event = o.event AND r.role = 'result'
    WHERE o.role = 'organism' AND categorycomboid <> 102161
), contributions AS (${matched_combinations})
SELECT * FROM (${monthly_report})
