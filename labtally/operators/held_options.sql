-- Each option of each cell of each existing combo.
SELECT DISTINCT categorycomboid, categoryoptioncomboid, categoryoptionid AS option
FROM categorycombos_optioncombos
JOIN categoryoptioncombos_categoryoptions USING (categoryoptioncomboid)
WHERE categorycomboid IN (SELECT categorycomboid FROM categorycombo)
