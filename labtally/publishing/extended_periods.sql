-- The caller's "periods_before" plus a monthly period for each month of "counts" that lacks one.
WITH missing AS (
    SELECT periodtypeid, startdate, last_day(startdate) AS enddate
    FROM counts, periodtype
    WHERE name = 'Monthly' AND startdate IS NOT NULL
    EXCEPT
    SELECT periodtypeid, startdate, enddate FROM periods_before
)
SELECT periodid, periodtypeid, startdate, enddate FROM periods_before
UNION ALL
SELECT (SELECT coalesce(max(periodid), 0) FROM periods_before)
       + row_number() OVER (ORDER BY startdate), *
FROM missing
