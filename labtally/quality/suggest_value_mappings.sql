-- The known text within one edit of each unknown one. Edits are of code points, where the
-- built-in levenshtein would count bytes.
WITH known AS (
    SELECT 'organism' AS axis, tag.value
    FROM dataelement, unnest(attributevalues) AS tags(tag)
    WHERE tag.attributeid = 1 AND tag.value <> ''
    UNION
    SELECT axis, code
    FROM dataelementcategoryoption, unnest(categories) AS axes(axis)
    WHERE axis IN ('sample', 'ward') AND code <> ''
), strangers AS (
    SELECT axis, value, count(*) AS value_rows
    FROM (
        SELECT role AS axis, value
        FROM trackedentitydatavalue JOIN (${field_roles}) ON field = dataelementid
    ) ANTI JOIN known USING (axis, value)
    WHERE axis IN ('organism', 'sample', 'ward') AND value <> ''
    GROUP BY ALL
), pairs AS (
    SELECT axis, strangers.value, known.value AS suggestion,
           translate(trim(strangers.value, ' '), capitals, lower(capitals)) AS a,
           translate(trim(known.value, ' '), capitals, lower(capitals)) AS b
    FROM strangers JOIN known USING (axis), (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
    WHERE abs(length(a) - length(b)) <= 1
), nearest AS (
    SELECT axis, value, suggestion, CAST(a <> b AS INTEGER) AS distance
    FROM pairs, unnest(range(length(a) + 1)) AS cuts(cut)
    WHERE left(a, cut) = left(b, cut)
      AND (substr(a, cut + 2) IN (substr(b, cut + 1), substr(b, cut + 2))
           OR substr(a, cut + 1) = substr(b, cut + 2))
    QUALIFY row_number() OVER (PARTITION BY axis, value ORDER BY a <> b, suggestion) = 1
)
SELECT * FROM strangers LEFT JOIN nearest USING (axis, value)
