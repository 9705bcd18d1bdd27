-- Isolates tested in, and not susceptible in, at least three drug classes.
WITH classes AS (
    SELECT dataelementid AS antibioticid, tag.value AS class
    FROM dataelement, unnest(attributevalues) AS tags(tag)
    WHERE tag.attributeid = 4 AND tag.value <> ''
), assessed AS (
    SELECT event, sourceid, year, organism, count(DISTINCT class) FILTER (grade > 0) AS failed
    FROM (${isolate_results}) JOIN classes USING (antibioticid)
    GROUP BY ALL
    HAVING count(DISTINCT class) >= 3
)
SELECT sourceid, year, organism, count(*) AS assessable, count(*) FILTER (failed >= 3) AS multidrug,
       count(*) FILTER (failed >= 3) / count(*) AS multidrug_share
FROM assessed
GROUP BY ALL
