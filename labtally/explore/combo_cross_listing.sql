-- Every cell with the blood option, once per link of the combo by sample only.
SELECT coc_name, coc_uid, option_uid, option_name,
       unnest((SELECT list(combo_name) FROM (${sample_combo_cells}))) AS combo_name
FROM (${named_cell_options})
WHERE categoryoptionid = 101676
