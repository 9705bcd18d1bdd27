-- Yearly results of each patient's first isolate per organism and antibiotic.
WITH results AS (
    SELECT * FROM (${first_isolates}) JOIN (${worst_results}) ON event = programstageinstanceid
)
SELECT *, tested >= 30 AS reportable FROM (${resistance_table})
