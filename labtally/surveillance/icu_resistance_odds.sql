-- Resistance in intensive care against other wards, pooled over sites.
WITH wards AS (
    SELECT event, bool_or(value = 'ICU') AS icu
    FROM (${recorded_texts})
    WHERE role = 'ward'
    GROUP BY ALL
), sites AS (
    SELECT organism, antibioticid, sourceid, count(*) AS n,
           count(*) FILTER (icu AND grade = 2) AS a,
           count(*) FILTER (icu AND grade < 2) AS b,
           count(*) FILTER (NOT icu AND grade = 2) AS c,
           count(*) FILTER (NOT icu AND grade < 2) AS d
    FROM (${isolate_results}) JOIN wards USING (event)
    WHERE sourceid IS NOT NULL
    GROUP BY ALL
)
SELECT organism, antibioticid,
       CAST(sum(a + b) AS BIGINT) AS icu_tested, CAST(sum(a) AS BIGINT) AS icu_resistant,
       CAST(sum(c + d) AS BIGINT) AS other_tested, CAST(sum(c) AS BIGINT) AS other_resistant,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM sites
GROUP BY ALL
