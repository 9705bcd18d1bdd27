-- Stored figures added up the organisation tree.
WITH RECURSIVE reached(sourceid, organisationunitid) AS (
    SELECT sourceid, sourceid FROM datavalue
    UNION
    SELECT sourceid, parentid
    FROM reached JOIN organisationunit USING (organisationunitid)
    WHERE parentid IS NOT NULL
)
SELECT organisationunitid, dataelementid, periodid, categoryoptioncomboid,
       CAST(sum(value) AS BIGINT) AS total, count(DISTINCT sourceid) AS sites
FROM datavalue JOIN reached USING (sourceid)
WHERE attributeoptioncomboid = 20 AND value IS NOT NULL AND deleted IS NOT TRUE
GROUP BY ALL
