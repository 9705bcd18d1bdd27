-- Combinations of the main report that count in no cell.
SELECT deid, options[1] AS sample_optionid, options[2] AS result_optionid,
       options[3] AS ward_optionid, categorycomboid,
       count(*) AS lost, count(DISTINCT event) AS events
FROM (${susceptibility_combinations})
ANTI JOIN (${susceptibility_contributions}) USING (deid, options)
GROUP BY ALL
