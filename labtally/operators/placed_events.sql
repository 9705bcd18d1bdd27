-- Every event with its patient, site, time, month and year.
SELECT programstageinstanceid AS event, programinstanceid AS patient,
       organisationunitid AS sourceid, executiondate,
       CAST(date_trunc('month', executiondate) AS DATE) AS startdate,
       CAST(year(executiondate) AS INTEGER) AS year
FROM programstageinstance
