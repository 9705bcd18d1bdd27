-- The stored values after publishing the main report, with periods named by type and bounds.
WITH counts AS (SELECT * FROM (${susceptibility_by_sample_ward}) WHERE sourceid IS NOT NULL),
     periods_before AS (SELECT * FROM reportperiod),
     values_before AS (SELECT * FROM datavalue SEMI JOIN reportperiod USING (periodid)),
     run AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' AS run_time)
SELECT dataelementid, periodtypeid, startdate, enddate, stored.* EXCLUDE (dataelementid, periodid)
FROM (${upserted_values}) AS stored JOIN (${extended_periods}) USING (periodid)
