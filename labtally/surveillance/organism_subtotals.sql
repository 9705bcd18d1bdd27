-- Isolates and patients by sample and ward, with all subtotals.
WITH texts AS (${recorded_texts})
SELECT organism, year,
       ['sample_ward', 'sample', 'ward', 'total'][grouping(sample, ward) + 1] AS level,
       sample, ward, count(DISTINCT event) AS isolates, count(DISTINCT patient) AS patients
FROM (${isolates})
LEFT JOIN (SELECT event, value AS sample FROM texts WHERE role = 'sample') USING (event)
LEFT JOIN (SELECT event, value AS ward FROM texts WHERE role = 'ward') USING (event)
GROUP BY organism, year, CUBE (sample, ward)
