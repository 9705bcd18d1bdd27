-- Every cell of the caller's "profiled" table as text, plus one null per column.
SELECT column_name, content
FROM (SELECT CAST(COLUMNS(profiled.*) AS VARCHAR) FROM profiled FULL JOIN (SELECT 1) ON false)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
