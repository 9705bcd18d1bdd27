-- Rows, nulls and empty texts of every column. The extra row of nulls keeps an empty table's lines.
WITH cells AS (
    SELECT 'programstageinstance' AS table_name, *
    FROM (WITH profiled AS (FROM programstageinstance) FROM (${table_cells}))
    UNION ALL
    SELECT 'trackedentitydatavalue' AS table_name, *
    FROM (WITH profiled AS (FROM trackedentitydatavalue) FROM (${table_cells}))
    UNION ALL
    SELECT 'datavalue' AS table_name, *
    FROM (WITH profiled AS (FROM datavalue) FROM (${table_cells}))
    UNION ALL
    SELECT 'dataelement' AS table_name, *
    FROM (WITH profiled AS (FROM dataelement) FROM (${table_cells}))
    UNION ALL
    SELECT 'dataelementcategoryoption' AS table_name, *
    FROM (WITH profiled AS (FROM dataelementcategoryoption) FROM (${table_cells}))
    UNION ALL
    SELECT 'categoryoptioncombo' AS table_name, *
    FROM (WITH profiled AS (FROM categoryoptioncombo) FROM (${table_cells}))
    UNION ALL
    SELECT 'categoryoptioncombos_categoryoptions' AS table_name, *
    FROM (WITH profiled AS (FROM categoryoptioncombos_categoryoptions) FROM (${table_cells}))
    UNION ALL
    SELECT 'categorycombos_optioncombos' AS table_name, *
    FROM (WITH profiled AS (FROM categorycombos_optioncombos) FROM (${table_cells}))
    UNION ALL
    SELECT 'categorycombo' AS table_name, *
    FROM (WITH profiled AS (FROM categorycombo) FROM (${table_cells}))
    UNION ALL
    SELECT 'periodtype' AS table_name, *
    FROM (WITH profiled AS (FROM periodtype) FROM (${table_cells}))
    UNION ALL
    SELECT 'reportperiod' AS table_name, *
    FROM (WITH profiled AS (FROM reportperiod) FROM (${table_cells}))
    UNION ALL
    SELECT 'organisationunit' AS table_name, *
    FROM (WITH profiled AS (FROM organisationunit) FROM (${table_cells}))
)
SELECT table_name, column_name, count(*) - 1 AS row_count,
       count(*) - count(content) - 1 AS null_count, count(*) FILTER (content = '') AS empty_count
FROM cells
GROUP BY ALL
