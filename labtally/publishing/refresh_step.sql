-- What publishing the caller's "report" onto "periods_before" and "values_before" changes.
WITH keys AS (SELECT DISTINCT * EXCLUDE (periodid) FROM report),
     counts AS (SELECT * FROM keys WHERE sourceid IS NOT NULL AND startdate IS NOT NULL),
     run AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' AS run_time),
     sizes AS (SELECT count(*) AS stored_rows FROM (${upserted_values}))
SELECT (SELECT count(*) FROM (${extended_periods}))
       - (SELECT count(*) FROM periods_before) AS months_created,
       stored_rows - (SELECT count(*) FROM values_before) AS inserted,
       (SELECT count(*) FROM counts) + (SELECT count(*) FROM values_before)
       - stored_rows AS updated,
       (SELECT count(*) FROM keys) - (SELECT count(*) FROM counts) AS skipped,
       stored_rows
FROM sizes
