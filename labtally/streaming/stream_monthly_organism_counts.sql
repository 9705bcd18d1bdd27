-- Isolates per site, month and organism.
SELECT sourceid, startdate, organism, count(*) AS isolates FROM (${isolates}) GROUP BY ALL
