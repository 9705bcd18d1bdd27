-- The latest row of every event and field.
SELECT programstageinstanceid, dataelementid, value, lastupdated
FROM trackedentitydatavalue
QUALIFY 1 = row_number() OVER (
    PARTITION BY programstageinstanceid, dataelementid
    ORDER BY lastupdated DESC NULLS LAST, value DESC NULLS LAST
)
