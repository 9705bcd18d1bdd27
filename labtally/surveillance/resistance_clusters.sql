-- Connected groups of highly resistant isolates, from the full list of their links.
WITH RECURSIVE members AS (
    SELECT event, organism, patient, sourceid, CAST(executiondate AS DATE) AS day,
           list(antibioticid ORDER BY antibioticid) AS profile
    FROM (${isolate_results})
    WHERE grade = 2 AND executiondate IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
), links AS (
    SELECT organism, a.event, b.event AS other
    FROM members AS a JOIN members AS b USING (organism, patient)
    WHERE abs(a.day - b.day) <= 14
    UNION
    SELECT organism, a.event, b.event
    FROM members AS a JOIN members AS b USING (organism, sourceid, profile)
    WHERE abs(a.day - b.day) <= 14
), reached(organism, event, origin) AS (
    SELECT organism, event, event FROM members
    UNION
    SELECT organism, other, origin
    FROM reached JOIN links USING (organism, event)
    WHERE origin < other
), labelled AS (
    SELECT organism, event, min(origin) AS cluster_id FROM reached GROUP BY ALL
)
SELECT event AS programstageinstanceid, organism, cluster_id, count(*) OVER peers AS cluster_size,
       count(DISTINCT sourceid) OVER peers AS cluster_sites
FROM labelled JOIN members USING (organism, event)
WINDOW peers AS (PARTITION BY organism, cluster_id)
QUALIFY cluster_size > 1
