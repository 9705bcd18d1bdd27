-- What publishing the organism report and then the main report changes.
WITH organisms AS (${organism_by_sample_ward})
SELECT 'organism_by_sample_ward' AS report, * FROM (
    WITH report AS (FROM organisms), periods_before AS (FROM reportperiod),
         values_before AS (FROM datavalue)
    SELECT * FROM (${refresh_step})
)
UNION ALL
SELECT 'susceptibility_by_sample_ward', * FROM (
    WITH first_periods AS (
        WITH counts AS (FROM organisms WHERE sourceid IS NOT NULL),
             periods_before AS (FROM reportperiod)
        SELECT * FROM (${extended_periods})
    ), first_values AS (
        WITH report AS (FROM organisms) SELECT * FROM (${published_values})
    ), periods_before AS (FROM first_periods), values_before AS (FROM first_values),
       report AS (${susceptibility_by_sample_ward})
    SELECT * FROM (${refresh_step})
)
