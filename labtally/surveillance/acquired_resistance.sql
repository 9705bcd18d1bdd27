-- Resistant results that directly follow a susceptible one.
SELECT event AS programstageinstanceid, organism, antibioticid, patient AS programinstanceid,
       lag(event) OVER history AS previous_eventid,
       CAST(CAST(executiondate AS DATE) - CAST(lag(executiondate) OVER history AS DATE) AS INTEGER)
           AS days_between
FROM (${isolate_results})
WHERE patient IS NOT NULL AND executiondate IS NOT NULL
WINDOW history AS (PARTITION BY patient, organism, antibioticid ORDER BY executiondate, event)
QUALIFY grade = 2 AND lag(grade) OVER history = 0
