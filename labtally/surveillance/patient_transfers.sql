-- Consecutive events of a real patient at two sites within ninety days.
WITH steps AS (
    SELECT patient, lag(sourceid) OVER history AS from_sourceid, sourceid AS to_sourceid,
           CAST(executiondate AS DATE) - CAST(lag(executiondate) OVER history AS DATE) AS days,
           lag(event) OVER history AS event_before
    FROM (${placed_events})
    WHERE patient <> 999999 AND sourceid IS NOT NULL AND executiondate IS NOT NULL
    WINDOW history AS (PARTITION BY patient ORDER BY executiondate, event)
)
SELECT from_sourceid, to_sourceid, count(*) AS transfers, count(DISTINCT patient) AS patients,
       count(*) FILTER (
           event_before IN (SELECT event FROM (${worst_results}) WHERE grade = 2)
       ) AS after_resistance
FROM steps
WHERE from_sourceid <> to_sourceid AND days <= 90
GROUP BY ALL
