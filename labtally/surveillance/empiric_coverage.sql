-- Susceptible shares weighted by how often each organism is found in a sample type.
WITH results AS (
    SELECT *
    FROM (${isolate_results})
    JOIN (SELECT DISTINCT event, value AS sample FROM (${recorded_texts}) WHERE role = 'sample')
    USING (event)
    WHERE year IS NOT NULL
), weighted AS (
    SELECT *, count(DISTINCT (event, organism)) OVER (PARTITION BY year, sample) AS isolates,
           count(DISTINCT event) OVER (PARTITION BY year, sample, organism) AS found
    FROM results
), organisms AS (
    SELECT year, sample, antibioticid, organism, isolates, found, count(*) AS tested,
           avg(if(grade = 0, 1, 0)) AS susceptible_share
    FROM weighted
    GROUP BY ALL
)
SELECT year, sample, antibioticid, isolates, CAST(sum(tested) AS BIGINT) AS tested,
       sum(found) / isolates AS assessed_share,
       sum(found * susceptible_share) / sum(found) AS coverage
FROM organisms
GROUP BY year, sample, antibioticid, isolates
