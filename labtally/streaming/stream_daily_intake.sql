-- Events entered per site and day.
SELECT organisationunitid AS sourceid, CAST(created AS DATE) AS entry_day, count(*) AS events,
       count(*) FILTER (CAST(executiondate AS DATE) < CAST(created AS DATE) - 30) AS late,
       count(*) FILTER (CAST(executiondate AS DATE) > CAST(created AS DATE)) AS future_dated,
       count(*) FILTER (executiondate IS NULL) AS undated
FROM programstageinstance
WHERE created IS NOT NULL
GROUP BY ALL
