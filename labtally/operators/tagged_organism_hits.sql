-- Recorded organisms with the coded elements that carry them as a tag.
SELECT texts.*, deid, categorycomboid, ends_with(code, '_AW') AS by_antibiotic
FROM (${recorded_texts}) AS texts JOIN (${element_tags}) USING (value)
WHERE role = 'organism' AND code IS NOT NULL
