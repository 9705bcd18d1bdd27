-- The site-months of each month, put on a new shelf after every hundred events.
WITH sized AS (
    SELECT coalesce(year(startdate) * 12 + month(startdate) - 1, 0) AS month_number,
           coalesce(sourceid, 0) AS site, count(DISTINCT programstageinstanceid) AS events,
           count(*) AS value_rows
    FROM (${indexed_values})
    GROUP BY 1, 2
), shelved AS (
    SELECT *, (sum(events) OVER (PARTITION BY month_number ORDER BY site) - events) // 100 AS step
    FROM sized
)
SELECT CAST((month_number << 40) + step AS BIGINT) AS shelf, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(value_rows) AS BIGINT) AS value_rows
FROM shelved
GROUP BY 1
