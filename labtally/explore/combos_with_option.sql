-- The cells of the combo by sample only that hold the blood option.
SELECT coc_name, coc_uid, option_uid, option_name, combo_name
FROM (${named_cell_options}) NATURAL JOIN (${sample_combo_cells})
WHERE categoryoptionid = 101676
