-- Each isolate with each of its results.
SELECT * FROM (${isolates}) JOIN (${worst_results}) USING (event)
