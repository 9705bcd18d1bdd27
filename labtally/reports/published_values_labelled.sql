-- Stored figures with readable names.
WITH cell_names AS (
    SELECT categoryoptioncomboid, string_agg(name, ' | ' ORDER BY categoryoptionid) AS option_names
    FROM (SELECT DISTINCT * FROM categoryoptioncombos_categoryoptions)
    JOIN dataelementcategoryoption USING (categoryoptionid)
    GROUP BY ALL
)
SELECT dataelementid, periodid, sourceid, categoryoptioncomboid, attributeoptioncomboid, value,
       dataelement.name AS element_name, organisationunit.name AS site_name, startdate,
       periodtype.name AS period_type, option_names
FROM datavalue
LEFT JOIN dataelement USING (dataelementid)
LEFT JOIN organisationunit ON organisationunitid = sourceid
LEFT JOIN reportperiod USING (periodid)
LEFT JOIN periodtype USING (periodtypeid)
LEFT JOIN cell_names USING (categoryoptioncomboid)
WHERE deleted IS NOT TRUE
