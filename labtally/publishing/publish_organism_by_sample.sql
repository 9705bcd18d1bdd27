-- The stored values after publishing organisms by sample.
WITH report AS (${organism_by_sample})
SELECT * FROM (${published_values})
