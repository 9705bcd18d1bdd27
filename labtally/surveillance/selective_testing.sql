-- How often each site tests for an antibiotic, against the other sites, with adjusted p-values.
WITH results AS (
    SELECT * FROM (${isolate_results}) WHERE sourceid IS NOT NULL AND year IS NOT NULL
), sites AS (
    SELECT sourceid, year, organism, count(DISTINCT event) AS isolates FROM results GROUP BY ALL
), tests AS (
    SELECT sourceid, year, organism, antibioticid, count(*) AS tests FROM results GROUP BY ALL
), network AS (
    SELECT year, organism, antibioticid, sum(tests) AS all_tests, any_value(total) AS total
    FROM tests NATURAL JOIN (SELECT year, organism, sum(isolates) AS total FROM sites GROUP BY ALL)
    GROUP BY ALL
), lines AS (
    SELECT *, coalesce(tests, 0) AS tested, tested / isolates AS tested_share,
           (all_tests - tested) / (total - isolates) AS others_share, all_tests / total AS share
    FROM sites NATURAL JOIN network NATURAL LEFT JOIN tests
    WHERE isolates >= 10 AND all_tests > tested
), surprises AS (
    SELECT *, list_sum([
        cell[1] * ln(cell[2] / cell[3]) FOR cell IN [
            [tested, tested_share, share],
            [isolates - tested, 1 - tested_share, 1 - share],
            [all_tests - tested, others_share, share],
            [total - isolates - all_tests + tested, 1 - others_share, 1 - share]
        ] IF cell[1] > 0
    ]) * CAST(tested_share < others_share AS INTEGER) AS surprise
    FROM lines
), ranked AS (
    SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS scaled
    FROM (SELECT *, exp(-floor(100 * least(greatest(surprise, 0), 700)) / 100) AS p_value FROM surprises)
)
SELECT sourceid, year, organism, antibioticid, isolates, tested, tested_share, others_share, p_value,
       min(scaled) OVER (ORDER BY p_value DESC) AS adjusted_p,
       adjusted_p <= 0.05 AND tested_share <= 0.75 * others_share AS is_selective
FROM ranked
