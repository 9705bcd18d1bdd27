-- The distinct non-blank texts of existing events, per field and role.
SELECT DISTINCT events.*, fields.*, typed.value
FROM trackedentitydatavalue AS typed
JOIN (${placed_events}) AS events ON event = typed.programstageinstanceid
JOIN (${field_roles}) AS fields ON field = typed.dataelementid
WHERE typed.value <> ''
