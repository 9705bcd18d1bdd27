-- Results by age band, sex and origin of the infection.
WITH traits AS (
    SELECT event,
           max(TRY_CAST(value AS INTEGER))
               FILTER (role = 'age' AND regexp_full_match(value, '[0-9]{1,2}')) AS age,
           string_agg(DISTINCT value) FILTER (role = 'sex' AND value IN ('F', 'M')) AS sexes,
           max(TRY_CAST(value AS DATE)) FILTER (
               role = 'admitted' AND value >= '0001'
               AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           ) AS admitted
    FROM (${recorded_texts})
    GROUP BY ALL
)
SELECT organism, antibioticid,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 14 THEN '0-14'
            WHEN age <= 64 THEN '15-64' ELSE '65+' END AS age_band,
       if(sexes IN ('F', 'M'), sexes, 'unknown') AS sex,
       CASE WHEN CAST(executiondate AS DATE) - admitted BETWEEN 0 AND 2 THEN 'community'
            WHEN CAST(executiondate AS DATE) - admitted > 2 THEN 'hospital'
            ELSE 'unknown' END AS origin,
       count(*) AS tested, count(*) FILTER (grade = 2) AS resistant
FROM (${isolate_results}) JOIN traits USING (event)
GROUP BY ALL
