-- The stored values after publishing the main report.
WITH report AS (${susceptibility_by_sample_ward})
SELECT * FROM (${published_values})
