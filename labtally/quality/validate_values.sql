-- Value rows per field and verdict.
SELECT dataelementid, verdict, count(*) AS value_rows FROM (${value_verdicts}) GROUP BY ALL
