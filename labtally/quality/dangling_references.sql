-- Per id column, the rows whose id is not in the table it points at.
WITH checks(table_name, column_name, key) AS (
    VALUES ('trackedentitydatavalue', 'programstageinstanceid', 'event'),
           ('trackedentitydatavalue', 'dataelementid', 'element'),
           ('programstageinstance', 'organisationunitid', 'unit'),
           ('datavalue', 'dataelementid', 'element'),
           ('datavalue', 'periodid', 'period'),
           ('datavalue', 'sourceid', 'unit'),
           ('datavalue', 'categoryoptioncomboid', 'cell'),
           ('datavalue', 'attributeoptioncomboid', 'cell'),
           ('dataelement', 'categorycomboid', 'combo'),
           ('categoryoptioncombos_categoryoptions', 'categoryoptioncomboid', 'cell'),
           ('categoryoptioncombos_categoryoptions', 'categoryoptionid', 'option'),
           ('categorycombos_optioncombos', 'categorycomboid', 'combo'),
           ('categorycombos_optioncombos', 'categoryoptioncomboid', 'cell'),
           ('reportperiod', 'periodtypeid', 'period type'),
           ('organisationunit', 'parentid', 'unit')
), known(key, id) AS (
    SELECT 'event', programstageinstanceid FROM programstageinstance
    UNION SELECT 'element', dataelementid FROM dataelement
    UNION SELECT 'unit', organisationunitid FROM organisationunit
    UNION SELECT 'period', periodid FROM reportperiod
    UNION SELECT 'cell', categoryoptioncomboid FROM categoryoptioncombo
    UNION SELECT 'combo', categorycomboid FROM categorycombo
    UNION SELECT 'option', categoryoptionid FROM dataelementcategoryoption
    UNION SELECT 'period type', periodtypeid FROM periodtype
), used AS (
    SELECT table_name, column_name, id
    FROM (
        SELECT 'trackedentitydatavalue' AS table_name, programstageinstanceid, dataelementid
        FROM trackedentitydatavalue
        UNION ALL BY NAME
        SELECT 'programstageinstance' AS table_name, organisationunitid FROM programstageinstance
        UNION ALL BY NAME
        SELECT 'datavalue' AS table_name, * LIKE '%id' FROM datavalue
        UNION ALL BY NAME
        SELECT 'dataelement' AS table_name, categorycomboid FROM dataelement
        UNION ALL BY NAME
        SELECT 'categoryoptioncombos_categoryoptions' AS table_name, *
        FROM categoryoptioncombos_categoryoptions
        UNION ALL BY NAME
        SELECT 'categorycombos_optioncombos' AS table_name, * FROM categorycombos_optioncombos
        UNION ALL BY NAME
        SELECT 'reportperiod' AS table_name, periodtypeid FROM reportperiod
        UNION ALL BY NAME
        SELECT 'organisationunit' AS table_name, parentid FROM organisationunit
    ) UNPIVOT (id FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(used.id) AS checked_rows,
       count(used.id) FILTER (known.id IS NULL) AS dangling_rows,
       count(DISTINCT used.id) FILTER (known.id IS NULL) AS dangling_ids,
       min(used.id) FILTER (known.id IS NULL) AS smallest_id
FROM checks
LEFT JOIN used USING (table_name, column_name)
LEFT JOIN known ON known.key = checks.key AND known.id = used.id
GROUP BY ALL
