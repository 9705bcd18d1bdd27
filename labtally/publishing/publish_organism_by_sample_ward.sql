-- The stored values after publishing organisms by sample and ward.
WITH report AS (${organism_by_sample_ward})
SELECT * FROM (${published_values})
