-- The caller's "results" per year, organism and antibiotic, with Wilson limits.
WITH counted AS (
    SELECT year, organism, antibioticid, count(*) AS tested,
           count(*) FILTER (grade = 2) AS resistant, count(*) FILTER (grade = 1) AS intermediate,
           count(*) FILTER (grade = 0) AS susceptible
    FROM results
    GROUP BY ALL
), parts AS (
    SELECT *, resistant / tested AS resistant_share, pow(1.96, 2) / tested AS pull,
           1.96 * sqrt((resistant_share * (1 - resistant_share) + pull / 4) / tested) AS margin
    FROM counted
)
SELECT * EXCLUDE (pull, margin),
       if(resistant = 0, 0, (resistant_share + pull / 2 - margin) / (1 + pull)) AS share_low,
       (resistant_share + pull / 2 + margin) / (1 + pull) AS share_high
FROM parts
