-- The values with their periods, before and after the main report is published.
WITH report AS (${susceptibility_by_sample_ward}),
     counts AS (SELECT * FROM report WHERE sourceid IS NOT NULL),
     periods_before AS (SELECT * FROM reportperiod)
SELECT 'pending' AS phase, * EXCLUDE (periodtypeid)
FROM datavalue FULL JOIN reportperiod USING (periodid)
UNION ALL
SELECT 'published', * EXCLUDE (periodtypeid)
FROM (${published_values}) FULL JOIN (${extended_periods}) USING (periodid)
