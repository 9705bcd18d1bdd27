-- Each link from the combo by sample only to a cell.
SELECT categoryoptioncomboid, name AS combo_name
FROM categorycombo JOIN categorycombos_optioncombos USING (categorycomboid)
WHERE categorycomboid = 102161
