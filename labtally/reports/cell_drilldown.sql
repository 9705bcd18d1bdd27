-- The events behind each count of the main report.
SELECT event AS programstageinstanceid, deid, categoryoptioncomboid, sourceid, startdate,
       count(*) AS contribution
FROM (${susceptibility_contributions})
GROUP BY ALL
