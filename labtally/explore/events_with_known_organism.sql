-- Events whose organism text is an element's code.
SELECT event AS programstageinstanceid, strftime(executiondate, '%Y%m') AS period, sourceid
FROM (${recorded_texts})
WHERE role = 'organism' AND value IN (SELECT code FROM dataelement)
