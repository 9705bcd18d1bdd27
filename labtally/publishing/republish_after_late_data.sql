-- The stored values after one run in July 2023 and another at the end of that year.
WITH early_periods AS (${early_periods}), early_values AS (${early_values}),
     counts AS (SELECT * FROM (${organism_by_sample_ward}) WHERE sourceid IS NOT NULL),
     periods_before AS (FROM early_periods), values_before AS (FROM early_values),
     run AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' AS run_time)
SELECT * FROM (${upserted_values})
