-- Each patient's first isolate of an organism per year.
SELECT patient AS programinstanceid, organism, year, event AS programstageinstanceid,
       executiondate, sourceid, count(*) OVER history AS isolates
FROM (${isolates})
WHERE patient IS NOT NULL AND executiondate IS NOT NULL
WINDOW history AS (PARTITION BY patient, organism, year)
QUALIFY row_number() OVER (history ORDER BY executiondate, event) = 1
