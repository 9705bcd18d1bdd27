-- The seven kinds of mapping metadata in one listing.
SELECT 'element' AS kind, dataelementid AS id, CAST(NULL AS BIGINT) AS linked_id, uid, code, name
FROM dataelement
UNION ALL
SELECT 'option', categoryoptionid, NULL, uid, code, name FROM dataelementcategoryoption
UNION ALL
SELECT 'combo', categorycomboid, NULL, uid, NULL, name FROM categorycombo WHERE uid = 'vgZPpD2yUly'
UNION ALL
SELECT 'combo_category', categorycomboid, NULL, NULL, NULL, unnest(categories) FROM categorycombo
UNION ALL
SELECT 'option_category', categoryoptionid, NULL, NULL, NULL, unnest(categories)
FROM dataelementcategoryoption
UNION ALL
SELECT 'combo_cell', categorycomboid, categoryoptioncomboid, NULL, NULL, NULL
FROM categorycombos_optioncombos
UNION ALL
SELECT 'cell_option', categoryoptioncomboid, categoryoptionid, NULL, NULL, NULL
FROM categoryoptioncombos_categoryoptions
