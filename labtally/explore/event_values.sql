-- Every value of a known event and field, with code, site and month.
SELECT programstageinstanceid, dataelementid, code, value, sourceid,
       strftime(executiondate, '%Y%m') AS period, startdate, last_day(startdate) AS enddate
FROM trackedentitydatavalue
JOIN dataelement USING (dataelementid)
JOIN (${placed_events}) ON event = programstageinstanceid
