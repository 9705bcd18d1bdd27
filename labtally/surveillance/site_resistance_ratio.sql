-- Each site's resistant results against those expected from its mix.
SELECT *, observed / nullif(expected, 0) AS ratio
FROM (
    SELECT sourceid, year, count(*) AS tested, count(*) FILTER (grade = 2) AS observed,
           sum(usual) AS expected
    FROM (
        SELECT *, avg(if(grade = 2, 1, 0)) OVER (PARTITION BY organism, antibioticid, year) AS usual
        FROM (${isolate_results})
        WHERE sourceid IS NOT NULL AND year IS NOT NULL
    )
    GROUP BY ALL
)
