-- The period table with a monthly period for every month that has events.
WITH counts AS (${placed_events}), periods_before AS (SELECT * FROM reportperiod)
SELECT * FROM (${extended_periods})
