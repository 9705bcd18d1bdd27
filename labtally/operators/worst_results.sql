-- The worst result of each event and antibiotic: 2 resistant, 1 intermediate, 0 susceptible.
SELECT event, field AS antibioticid,
       max(CASE value WHEN 'Resistant' THEN 2 WHEN 'Intermediate' THEN 1 ELSE 0 END) AS grade
FROM (${recorded_texts})
WHERE role = 'result' AND value IN ('Resistant', 'Intermediate', 'Susceptible')
GROUP BY ALL
