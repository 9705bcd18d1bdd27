-- Every mapped antibiotic result with names.
SELECT event AS programstageinstanceid, sourceid, field AS antibioticid,
       dataelement.name AS antibiotic_name, value AS ris_code, categoryoptionid,
       dataelementcategoryoption.name AS option_name
FROM (${option_hits})
JOIN dataelement ON dataelementid = field
JOIN dataelementcategoryoption ON categoryoptionid = option
WHERE role = 'result'
