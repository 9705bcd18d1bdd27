-- The stored values after a run in July 2023.
WITH counts AS (${early_counts}), periods_before AS (FROM reportperiod),
     values_before AS (FROM datavalue),
     run AS (SELECT TIMESTAMPTZ '2023-07-01 00:00:00+00' AS run_time)
SELECT * FROM (${upserted_values})
