-- Each stored figure under its portable names, and whether it has them all.
WITH elements AS (
    SELECT * FROM dataelement WHERE uid <> '' QUALIFY count(*) OVER (PARTITION BY uid) = 1
), cells AS (
    SELECT * FROM categoryoptioncombo WHERE uid <> '' QUALIFY count(*) OVER (PARTITION BY uid) = 1
), months AS (
    SELECT periodid, strftime(startdate, '%Y%m') AS period
    FROM reportperiod JOIN periodtype USING (periodtypeid)
    WHERE name = 'Monthly' AND day(startdate) = 1 AND enddate = last_day(startdate)
)
SELECT sourceid, period, elements.uid AS element_uid, cells.uid AS cell_uid,
       attributes.uid AS attribute_uid, value, storedby, lastupdated, comment, followup, deleted,
       CASE WHEN period IS NULL THEN 'no_period'
            WHEN element_uid IS NULL THEN 'no_element'
            WHEN cell_uid IS NULL THEN 'no_cell'
            WHEN attribute_uid IS NULL THEN 'no_attribute'
            WHEN sourceid NOT IN (SELECT organisationunitid FROM organisationunit) THEN 'no_site'
            ELSE 'exported' END AS outcome
FROM datavalue
LEFT JOIN months USING (periodid)
LEFT JOIN elements USING (dataelementid)
LEFT JOIN cells USING (categoryoptioncomboid)
LEFT JOIN cells AS attributes ON attributes.categoryoptioncomboid = attributeoptioncomboid
