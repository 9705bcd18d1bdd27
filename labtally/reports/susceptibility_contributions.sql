-- The combinations of the main report, once per cell they count in.
WITH combinations AS (
    SELECT * FROM (${susceptibility_combinations}) WHERE categorycomboid <> 102161
)
SELECT * FROM (${matched_combinations})
