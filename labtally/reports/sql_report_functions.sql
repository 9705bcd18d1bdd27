-- Both scheduled reports, one below the other.
SELECT 'organism_by_sample_ward' AS report, * FROM (${organism_by_sample_ward})
UNION ALL
SELECT 'susceptibility_by_sample_ward', * FROM (${susceptibility_by_sample_ward})
