-- One line per event with its latest texts and the antibiotics it resists.
WITH typed AS (
    SELECT *
    FROM trackedentitydatavalue JOIN (${field_roles}) ON field = dataelementid
    WHERE value <> ''
), latest AS (
    SELECT * FROM typed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY programstageinstanceid, role ORDER BY lastupdated DESC NULLS LAST, value DESC
    )
), resisted AS (
    SELECT programstageinstanceid,
           string_agg(DISTINCT field_code, ',' ORDER BY field_code) AS resistant_to
    FROM typed
    WHERE role = 'result' AND value = 'Resistant' AND field_code <> ''
    GROUP BY ALL
)
SELECT programstageinstanceid, executiondate, organisationunitid AS sourceid,
       max(value) FILTER (role = 'organism') AS organism,
       max(value) FILTER (role = 'sample') AS sample, max(value) FILTER (role = 'ward') AS ward,
       max(value) FILTER (role = 'age') AS age, max(value) FILTER (role = 'sex') AS sex,
       max(value) FILTER (role = 'notes') AS notes, resistant_to
FROM programstageinstance
LEFT JOIN latest USING (programstageinstanceid)
LEFT JOIN resisted USING (programstageinstanceid)
GROUP BY ALL
