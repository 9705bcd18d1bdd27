-- The options of every cell, per combo.
SELECT categorycomboid, categoryoptioncomboid,
       string_agg(option, ',' ORDER BY option) AS option_ids, count(*) AS option_count,
       name AS combo_name
FROM (${held_options}) JOIN categorycombo USING (categorycomboid)
GROUP BY ALL
