-- Each element with each of its distinct tag texts.
SELECT DISTINCT dataelementid AS deid, code, name, categorycomboid, tag.value
FROM dataelement, unnest(attributevalues) AS tags(tag)
