-- When each event had all four axes filled.
WITH filled AS (
    SELECT programstageinstanceid, role, min(lastupdated) AS filled_at,
           list_position(['organism', 'sample', 'ward', 'result'], role) AS position
    FROM trackedentitydatavalue JOIN (${field_roles}) ON field = dataelementid
    WHERE value <> '' AND lastupdated IS NOT NULL AND position > 0
    GROUP BY ALL
)
SELECT programstageinstanceid, organisationunitid AS sourceid, max(filled_at) AS completed_at,
       last(role ORDER BY filled_at, position) AS last_axis
FROM filled JOIN programstageinstance USING (programstageinstanceid)
GROUP BY ALL
HAVING count(*) = 4
