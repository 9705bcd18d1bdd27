-- The value rows that an index as of December 2023 covers, with the places of their events.
SELECT typed.*, sourceid, startdate
FROM trackedentitydatavalue AS typed LEFT JOIN (${placed_events}) ON event = programstageinstanceid
WHERE lastupdated IS NULL OR lastupdated < '2023-12-01'
