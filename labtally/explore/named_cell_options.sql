-- Each link from an existing cell to an existing option, with their names and uids.
SELECT categoryoptioncomboid, categoryoptionid, cells.name AS coc_name, cells.uid AS coc_uid,
       options.uid AS option_uid, options.name AS option_name
FROM categoryoptioncombo AS cells
JOIN categoryoptioncombos_categoryoptions USING (categoryoptioncomboid)
JOIN dataelementcategoryoption AS options USING (categoryoptionid)
