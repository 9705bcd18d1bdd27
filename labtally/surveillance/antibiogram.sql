-- Yearly results of all isolates per organism and antibiotic.
WITH results AS (${isolate_results})
SELECT * FROM (${resistance_table})
