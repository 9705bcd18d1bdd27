-- The 2x2 table and correlation of each two antibiotics, per organism.
WITH results AS (${isolate_results}), tables AS (
    SELECT organism, a.antibioticid AS antibiotic_a, b.antibioticid AS antibiotic_b,
           count(*) FILTER (a.grade = 2 AND b.grade = 2) AS both_resistant,
           count(*) FILTER (a.grade = 2 AND b.grade < 2) AS only_a,
           count(*) FILTER (a.grade < 2 AND b.grade = 2) AS only_b,
           count(*) FILTER (a.grade < 2 AND b.grade < 2) AS neither
    FROM results AS a JOIN results AS b USING (event, organism)
    WHERE a.antibioticid < b.antibioticid
    GROUP BY ALL
)
SELECT *, (both_resistant * neither - only_a * only_b) / nullif(sqrt(
    CAST(both_resistant + only_a AS DOUBLE) * (only_b + neither)
    * (both_resistant + only_b) * (only_a + neither)
), 0) AS phi
FROM tables
