-- The caller's "values_before" after its "counts" have been published at its "run" time.
WITH fresh AS (
    SELECT DISTINCT deid AS dataelementid, periods.periodid, sourceid, categoryoptioncomboid,
           CAST(20 AS BIGINT) AS attributeoptioncomboid, value, run_time
    FROM counts
    JOIN (${extended_periods}) AS periods USING (startdate, enddate)
    JOIN periodtype USING (periodtypeid), run
    WHERE name = 'Monthly'
), keyed AS (
    SELECT * EXCLUDE (value), value AS counted FROM fresh
)
SELECT * FROM values_before NATURAL ANTI JOIN keyed
UNION ALL
SELECT values_before.* REPLACE (counted AS value, 'lab_counts' AS storedby, run_time AS lastupdated)
FROM values_before NATURAL JOIN keyed
UNION ALL
SELECT dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid,
       counted, 'lab_counts', run_time, run_time, NULL, false, false
FROM keyed NATURAL ANTI JOIN values_before
