-- The cells of the combo by sample only, with their options.
SELECT coc_name, coc_uid, combo_name, option_name
FROM (${named_cell_options}) NATURAL JOIN (${sample_combo_cells})
