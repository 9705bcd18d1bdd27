-- The organism counts that could be published in July 2023.
WITH early_events AS (
    SELECT * FROM programstageinstance WHERE created < '2023-07-01'
), early_rows AS (
    SELECT * FROM trackedentitydatavalue WHERE lastupdated < '2023-07-01'
)
SELECT * FROM (
    WITH programstageinstance AS (FROM early_events), trackedentitydatavalue AS (FROM early_rows)
    SELECT * FROM (${organism_by_sample_ward}) WHERE sourceid IS NOT NULL
)
