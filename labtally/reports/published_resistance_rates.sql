-- Yearly resistance from the stored counts.
WITH decoded AS (
    SELECT categoryoptioncomboid, drug.value AS antibiotic,
           count(*) FILTER (other.value = 'Resistant') > 0 AS is_resistant
    FROM categoryoptioncombos_categoryoptions
    JOIN dataelementcategoryoption USING (categoryoptionid),
         unnest(attributevalues) AS drugs(drug), unnest(attributevalues) AS others(other)
    WHERE drug.attributeid = 2 AND drug.value <> ''
    GROUP BY ALL
)
SELECT *, resistant / nullif(tested, 0) AS resistant_share
FROM (
    SELECT dataelementid, CAST(year(startdate) AS INTEGER) AS year, antibiotic,
           CAST(sum(value) AS BIGINT) AS tested,
           CAST(sum(if(is_resistant, value, 0)) AS BIGINT) AS resistant
    FROM datavalue
    JOIN (${monthly_periods}) USING (periodid)
    JOIN decoded USING (categoryoptioncomboid)
    WHERE attributeoptioncomboid = 20 AND value IS NOT NULL AND deleted IS NOT TRUE
    GROUP BY ALL
)
