-- How many events fill each reporting axis.
SELECT *, complete / events AS complete_share
FROM (
    SELECT sourceid, startdate, count(*) AS events,
           count(*) FILTER ('organism' IN roles) AS with_organism,
           count(*) FILTER ('sample' IN roles) AS with_sample,
           count(*) FILTER ('ward' IN roles) AS with_ward,
           count(*) FILTER ('result' IN roles) AS with_result,
           count(*) FILTER (roles @> ['organism', 'sample', 'ward', 'result']) AS complete
    FROM (${placed_events})
    LEFT JOIN (SELECT event, list(role) AS roles FROM (${recorded_texts}) GROUP BY ALL)
    USING (event)
    GROUP BY ALL
)
