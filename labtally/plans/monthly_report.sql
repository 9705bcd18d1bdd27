-- The caller's "contributions" counted by month, with every period that has the month's bounds.
SELECT deid, sourceid, startdate, enddate, periodid, categoryoptioncomboid, value
FROM (
    SELECT deid, sourceid, startdate, last_day(startdate) AS enddate, categoryoptioncomboid,
           count(*) AS value
    FROM contributions
    GROUP BY ALL
)
LEFT JOIN reportperiod USING (startdate, enddate)
