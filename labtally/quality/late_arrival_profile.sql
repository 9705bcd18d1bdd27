-- Each month's events by the months that passed until they were entered.
SELECT *, CAST(sum(events) OVER so_far AS BIGINT) AS events_so_far,
       sum(events) OVER so_far / sum(events) OVER (PARTITION BY startdate) AS share_so_far
FROM (
    SELECT CAST(date_trunc('month', executiondate) AS DATE) AS startdate,
           CAST(greatest(date_diff('month', executiondate, created), 0) AS INTEGER) AS lag_months,
           count(*) AS events
    FROM programstageinstance
    WHERE executiondate IS NOT NULL AND created IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY startdate ORDER BY lag_months)
