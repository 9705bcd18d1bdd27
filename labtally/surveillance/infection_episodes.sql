-- Cultures of a patient and organism in fourteen-day episodes.
WITH RECURSIVE cultures AS (
    SELECT patient, organism, CAST(executiondate AS DATE) AS day
    FROM (${isolates})
    WHERE patient IS NOT NULL AND executiondate IS NOT NULL
), openings(patient, organism, first_day) AS (
    SELECT patient, organism, min(day) FROM cultures GROUP BY ALL
    UNION ALL
    SELECT patient, organism, min(day)
    FROM openings JOIN cultures USING (patient, organism)
    WHERE day >= first_day + 14
    GROUP BY ALL
)
SELECT patient AS programinstanceid, organism, first_day, max(day) AS last_day, count(*) AS isolates
FROM openings JOIN cultures USING (patient, organism)
WHERE day BETWEEN first_day AND first_day + 13
GROUP BY ALL
