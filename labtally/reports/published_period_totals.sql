-- Monthly figures added up into the quarters and years that cover them.
SELECT longer.periodid, periodtype.name AS period_type, dataelementid, sourceid,
       categoryoptioncomboid, attributeoptioncomboid,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS months
FROM datavalue
JOIN (${monthly_periods}) AS monthly USING (periodid)
JOIN reportperiod AS longer
  ON longer.startdate <= monthly.startdate AND longer.enddate >= monthly.enddate
JOIN periodtype ON periodtype.periodtypeid = longer.periodtypeid
WHERE periodtype.name IN ('Quarterly', 'Yearly') AND value IS NOT NULL AND deleted IS NOT TRUE
GROUP BY ALL
