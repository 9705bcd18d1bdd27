-- Fields in which an event holds different texts.
SELECT programstageinstanceid, dataelementid, count(DISTINCT value) AS distinct_values,
       count(*) AS value_rows,
       first(value ORDER BY lastupdated NULLS FIRST, value) AS earliest_value,
       last(value ORDER BY lastupdated NULLS FIRST, value) AS latest_value
FROM trackedentitydatavalue
WHERE value <> ''
GROUP BY ALL
HAVING count(DISTINCT value) > 1
