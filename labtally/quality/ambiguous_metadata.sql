-- Repeated codes and twin cells.
SELECT kind, shared, string_agg(id, ',' ORDER BY id) AS ids, count(*) AS members
FROM (
    SELECT 'element_code' AS kind, code AS shared, dataelementid AS id FROM dataelement
    UNION ALL
    SELECT 'option_code', code, categoryoptionid FROM dataelementcategoryoption
    UNION ALL
    SELECT 'cell_options',
           categorycomboid || ':' || string_agg(categoryoptionid, ',' ORDER BY categoryoptionid),
           categoryoptioncomboid
    FROM (
        SELECT DISTINCT *
        FROM categorycombos_optioncombos NATURAL JOIN categoryoptioncombos_categoryoptions
    )
    GROUP BY categorycomboid, categoryoptioncomboid
)
WHERE shared <> ''
GROUP BY ALL
HAVING count(*) > 1
