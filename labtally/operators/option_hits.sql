-- Recorded texts with the options they reach: results through tags, the rest through codes.
WITH texts AS (${recorded_texts})
SELECT texts.*, option
FROM texts JOIN (${result_options}) USING (field_code, value)
WHERE role = 'result'
UNION ALL
SELECT texts.*, categoryoptionid
FROM texts JOIN dataelementcategoryoption ON code = value
WHERE role IN ('sample', 'ward', 'sex')
