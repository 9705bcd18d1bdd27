-- Each text with the site-months that use it, or with its event where that has no place.
SELECT DISTINCT dataelementid,
       if(length(value) <= 64, value, left(value, 1) || sha256(value)) AS text,
       if(is_placed, sourceid, NULL) AS sourceid, if(is_placed, startdate, NULL) AS startdate,
       if(is_placed, NULL, programstageinstanceid) AS programstageinstanceid
FROM (SELECT *, sourceid IS NOT NULL AND startdate IS NOT NULL AS is_placed FROM (${indexed_values}))
WHERE value <> ''
