-- The stored values after both scheduled reports have been published together.
WITH report AS (
    SELECT * FROM (${organism_by_sample_ward})
    UNION ALL
    SELECT * FROM (${susceptibility_by_sample_ward})
)
SELECT * FROM (${published_values})
