-- Each existing event once per organism text.
SELECT DISTINCT event, patient, sourceid, executiondate, startdate, year, value AS organism
FROM (${recorded_texts})
WHERE role = 'organism'
