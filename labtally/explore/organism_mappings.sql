-- The measures that each rule reaches from each recorded organism.
WITH reached AS (
    SELECT 'code' AS rule, code AS organism, dataelementid AS deid, name FROM dataelement
    UNION ALL
    SELECT 'prefix', code[1:3], dataelementid, name
    FROM dataelement
    WHERE length(code) > 2 AND ends_with(code, 'AW')
    UNION ALL
    SELECT if(ends_with(code, '_AW'), 'tag_aw', 'tag'), value, deid, name
    FROM (${element_tags})
    WHERE code IS NOT NULL
), asked AS (
    SELECT organism, unnest(['code', 'prefix', 'tag_aw', 'tag']) AS rule, count(*) AS events
    FROM (${isolates})
    GROUP BY organism
)
SELECT organism, rule, events, count(deid) AS elements, max(name) AS label
FROM asked LEFT JOIN reached USING (organism, rule)
GROUP BY ALL
