-- Months three Poisson deviations above the mean of the twelve before.
WITH monthly AS (
    SELECT sourceid, organism, startdate, count(*) AS isolates FROM (${isolates}) GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT CAST(coalesce(sum(isolates), 0) AS BIGINT)
        FROM monthly AS past
        WHERE past.sourceid = this.sourceid AND past.organism = this.organism
          AND date_diff('month', past.startdate, this.startdate) BETWEEN 1 AND 12
    ) AS baseline
    FROM monthly AS this
    WHERE isolates >= 3
)
SELECT compared.*, baseline / 12 AS expected
FROM compared
JOIN (SELECT sourceid, min(startdate) AS opened FROM (${placed_events}) GROUP BY ALL)
USING (sourceid)
WHERE 12 * isolates > baseline AND pow(12 * isolates - baseline, 2) > 108 * baseline
  AND date_diff('month', opened, startdate) >= 12
