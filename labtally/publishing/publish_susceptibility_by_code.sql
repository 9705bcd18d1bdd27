-- The stored values after publishing antibiotic results mapped by code.
WITH report AS (${susceptibility_by_code})
SELECT * FROM (${published_values})
