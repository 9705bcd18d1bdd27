-- Each site's first finding of an organism resistant to an antibiotic.
WITH earliest AS (
    SELECT programstageinstanceid, role, field, value, min(lastupdated) AS written
    FROM trackedentitydatavalue JOIN (${field_roles}) ON field = dataelementid
    WHERE value <> '' AND lastupdated IS NOT NULL
    GROUP BY ALL
)
SELECT organisationunitid AS sourceid, o.value AS organism, r.field AS antibioticid,
       programstageinstanceid, greatest(o.written, r.written) AS alerted_at
FROM earliest AS o
JOIN earliest AS r USING (programstageinstanceid)
JOIN programstageinstance USING (programstageinstanceid)
WHERE o.role = 'organism' AND r.role = 'result' AND r.value = 'Resistant'
  AND organisationunitid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sourceid, organism, antibioticid ORDER BY alerted_at, programstageinstanceid
)
