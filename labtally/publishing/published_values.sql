-- The stored values after the caller's "report" has been published.
WITH counts AS (SELECT * FROM report WHERE sourceid IS NOT NULL),
     periods_before AS (SELECT * FROM reportperiod),
     values_before AS (SELECT * FROM datavalue),
     run AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' AS run_time)
SELECT * FROM (${upserted_values})
