-- The periods after a run in July 2023.
WITH counts AS (${early_counts}), periods_before AS (FROM reportperiod)
SELECT * FROM (${extended_periods})
