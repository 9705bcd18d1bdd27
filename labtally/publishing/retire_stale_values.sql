-- The stored values with the published counts that no report produces marked as deleted.
WITH produced AS (
    SELECT deid AS dataelementid, sourceid, startdate, enddate, categoryoptioncomboid
    FROM (${sql_report_functions})
), stale AS (
    SELECT datavalue.*
    FROM datavalue
    JOIN (${monthly_periods}) USING (periodid)
    ANTI JOIN produced USING (dataelementid, sourceid, startdate, enddate, categoryoptioncomboid)
    WHERE storedby = 'lab_counts' AND attributeoptioncomboid = 20 AND deleted IS NOT TRUE
)
(SELECT * FROM datavalue EXCEPT ALL SELECT * FROM stale)
UNION ALL
SELECT * REPLACE (true AS deleted, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS lastupdated) FROM stale
