-- Rows and totals per period, before and after an undisturbed publish of the main report.
WITH report AS (${susceptibility_by_sample_ward}), seen_periods AS (
    SELECT 'stopped' AS phase, * FROM reportperiod
    UNION ALL
    SELECT 'restarted', * FROM (
        WITH counts AS (FROM report WHERE sourceid IS NOT NULL),
             periods_before AS (FROM reportperiod)
        SELECT * FROM (${extended_periods})
    )
), seen_values AS (
    SELECT 'stopped' AS phase, * FROM datavalue
    UNION ALL
    SELECT 'restarted', * FROM (${published_values})
)
SELECT phase, periodid, startdate, count(sourceid) AS stored_rows,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM seen_periods LEFT JOIN seen_values USING (phase, periodid)
GROUP BY ALL
