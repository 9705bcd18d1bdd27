-- The stored values after republishing the site-months changed since December 2023.
WITH touched AS (
    SELECT sourceid, startdate
    FROM (${placed_events})
    WHERE event IN (
        SELECT programstageinstanceid FROM programstageinstance WHERE created >= '2023-12-01'
        UNION
        SELECT programstageinstanceid FROM trackedentitydatavalue WHERE lastupdated >= '2023-12-01'
    )
), report AS (
    SELECT * FROM (${susceptibility_by_sample_ward}) SEMI JOIN touched USING (sourceid, startdate)
)
SELECT * FROM (${published_values})
