-- Runs of silent months between two active months of a site.
WITH active AS (
    SELECT sourceid, startdate, count(*) AS events FROM (${placed_events}) GROUP BY ALL
)
SELECT earlier.sourceid, last_day(earlier.startdate) + 1 AS gap_start,
       later.startdate - 1 AS gap_end,
       CAST(date_diff('month', earlier.startdate, later.startdate) - 1 AS INTEGER) AS months,
       earlier.events AS events_before, later.events AS events_after
FROM active AS earlier
ASOF JOIN active AS later
  ON earlier.sourceid = later.sourceid AND earlier.startdate < later.startdate
WHERE months > 0
