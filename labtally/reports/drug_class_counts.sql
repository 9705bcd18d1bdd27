-- The combinations of the main report, tested against every group of options.
WITH classed AS (
    SELECT tag.value AS drug_class, results.value AS result, list(option) AS results
    FROM dataelement, unnest(attributevalues) AS tags(tag), (${result_options}) AS results
    WHERE list_contains(groupuids, 'UqaPXt3CGcz') AND tag.attributeid = 4 AND tag.value <> ''
      AND field_code = code AND results.value IN ('Resistant', 'Intermediate', 'Susceptible')
    GROUP BY 1, 2
), levels AS (
    SELECT care, list(categoryoptionid) AS places
    FROM dataelementcategoryoption, unnest(['intensive', 'other']) AS levels(care)
    WHERE list_contains(categories, 'sample')
       OR (list_contains(categories, 'ward') AND care = if(code = 'ICU', 'intensive', 'other'))
    GROUP BY care
)
SELECT deid, sourceid, startdate, drug_class, result, care, count(*) AS value
FROM (${susceptibility_combinations}), classed, levels
WHERE list_has_all(results || places, options)
GROUP BY ALL
