-- The caller's "combinations", once per cell of their combo that holds all their "options".
WITH wanted AS (
    SELECT DISTINCT categorycomboid, options, unnest(options) AS option FROM combinations
), cells AS (
    SELECT categorycomboid, options, categoryoptioncomboid
    FROM wanted JOIN (${held_options}) USING (categorycomboid, option)
    GROUP BY categorycomboid, options, categoryoptioncomboid
    HAVING count(*) = len(list_distinct(options))
)
SELECT * FROM combinations JOIN cells USING (categorycomboid, options)
