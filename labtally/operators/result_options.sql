-- The option that an antibiotic's code and a result text lead to.
SELECT DISTINCT drug.value AS field_code, result.value, categoryoptionid AS option
FROM dataelementcategoryoption, unnest(attributevalues) AS drugs(drug),
     unnest(attributevalues) AS results(result)
WHERE drug.attributeid IS NOT NULL
