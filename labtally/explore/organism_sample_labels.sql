-- Events per raw organism and sample label.
WITH pairs AS (
    SELECT DISTINCT programstageinstanceid AS event, field, role, value
    FROM trackedentitydatavalue JOIN (${field_roles}) ON field = dataelementid
    WHERE role = 'organism' OR (role = 'sample' AND value <> '')
), labelled AS (
    SELECT event, coalesce(string_agg(value, '' ORDER BY value) FILTER (role = 'organism'), '')
        || ':' || coalesce(string_agg(value, '' ORDER BY value) FILTER (role = 'sample'), '') AS so
    FROM pairs
    GROUP BY event
)
SELECT so, count(*) AS count, strftime(executiondate, '%Y%m') AS period, sourceid
FROM labelled JOIN (${placed_events}) USING (event)
GROUP BY ALL
