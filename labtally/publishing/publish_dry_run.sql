-- Stored antibiotic counts beside those that the main report would publish.
WITH counted AS (
    SELECT DISTINCT deid AS dataelementid, sourceid, startdate, enddate, categoryoptioncomboid,
           value AS new_value
    FROM (${susceptibility_by_sample_ward})
    WHERE sourceid IS NOT NULL AND startdate IS NOT NULL
), kept AS (
    SELECT dataelementid, sourceid, startdate, enddate, categoryoptioncomboid,
           value AS stored_value, periodid
    FROM datavalue JOIN (${monthly_periods}) USING (periodid) JOIN dataelement USING (dataelementid)
    WHERE attributeoptioncomboid = 20 AND ends_with(code, '_AW')
)
SELECT * EXCLUDE (periodid),
       CASE WHEN periodid IS NULL THEN 'insert'
            WHEN new_value IS NULL THEN 'stale'
            WHEN new_value = stored_value THEN 'same'
            ELSE 'change' END AS outcome
FROM kept NATURAL FULL JOIN counted
