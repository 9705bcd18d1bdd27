-- Events with the patient, site, time and content of one with a smaller id.
WITH contents AS (
    SELECT programstageinstanceid, list_sort(list(DISTINCT (dataelementid, value))) AS content
    FROM trackedentitydatavalue
    WHERE value <> ''
    GROUP BY ALL
)
SELECT programstageinstanceid, min(programstageinstanceid) OVER copies AS duplicate_of,
       count(*) OVER copies AS group_size
FROM programstageinstance JOIN contents USING (programstageinstanceid)
WHERE programinstanceid IS NOT NULL AND organisationunitid IS NOT NULL AND executiondate IS NOT NULL
WINDOW copies AS (PARTITION BY programinstanceid, organisationunitid, executiondate, content)
QUALIFY programstageinstanceid > duplicate_of
