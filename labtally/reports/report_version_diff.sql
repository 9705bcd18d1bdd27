-- Counts that differ between the code-based and the tag-based report.
WITH versions AS (
    SELECT DISTINCT deid, sourceid, startdate, categoryoptioncomboid, value AS coded, 0 AS tagged
    FROM (${susceptibility_by_code})
    UNION
    SELECT deid, sourceid, startdate, categoryoptioncomboid, 0, value
    FROM (${susceptibility_by_attribute})
)
SELECT deid, sourceid, startdate, categoryoptioncomboid, max(coded) AS by_code,
       max(tagged) AS by_attribute, max(tagged) - max(coded) AS difference
FROM versions
GROUP BY ALL
HAVING max(tagged) <> max(coded)
