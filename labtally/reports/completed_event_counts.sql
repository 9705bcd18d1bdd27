-- The main report over finished, undeleted events.
WITH contributions AS (
    SELECT * FROM (${susceptibility_contributions})
    WHERE event IN (
        SELECT programstageinstanceid FROM programstageinstance
        WHERE status = 'COMPLETED' AND deleted IS NOT TRUE
    )
)
SELECT * FROM (${monthly_report})
