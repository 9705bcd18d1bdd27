-- Organism totals beside the events behind them.
SELECT deid, sourceid, startdate, CAST(sum(times) AS BIGINT) AS counted, count(*) AS events,
       count(*) FILTER (times > 1) AS repeated_events
FROM (
    SELECT event, deid, sourceid, startdate, count(*) AS times
    FROM (${organism_contributions})
    GROUP BY ALL
)
GROUP BY ALL
