-- The five commonest organisms of each site and sample.
WITH counted AS (
    SELECT sourceid, sample, organism, count(*) AS isolates
    FROM (${isolates})
    JOIN (SELECT DISTINCT event, value AS sample FROM (${recorded_texts}) WHERE role = 'sample')
    USING (event)
    GROUP BY ALL
)
SELECT sourceid, sample,
       CAST(row_number() OVER (peers ORDER BY isolates DESC, organism) AS INTEGER) AS place,
       organism, isolates, isolates / sum(isolates) OVER peers AS share
FROM counted
WINDOW peers AS (PARTITION BY sourceid, sample)
QUALIFY place <= 5
