-- Every subset of every isolate's resistances, kept where enough isolates have it.
WITH RECURSIVE resisted AS (
    SELECT * FROM (${worst_results}) WHERE grade = 2
), subsets(event, ids) AS (
    SELECT event, [antibioticid] FROM resisted
    UNION ALL
    SELECT event, list_append(ids, antibioticid)
    FROM subsets JOIN resisted USING (event)
    WHERE antibioticid > ids[-1]
), counted AS (
    SELECT event, organism, count(*) OVER (PARTITION BY organism) AS total FROM (${isolates})
)
SELECT organism, array_to_string(ids, ',') AS antibiotic_ids, CAST(len(ids) AS INTEGER) AS set_size,
       count(*) AS isolates, count(*) / total AS support
FROM counted JOIN subsets USING (event)
GROUP BY organism, ids, total
HAVING count(*) >= 10 AND count(*) * 100 >= total
