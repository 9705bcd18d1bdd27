-- All five reports, one below the other.
SELECT * FROM (${sql_report_functions})
UNION ALL
SELECT 'organism_by_sample', * FROM (${organism_by_sample})
UNION ALL
SELECT 'susceptibility_by_code', * FROM (${susceptibility_by_code})
UNION ALL
SELECT 'susceptibility_by_attribute', * FROM (${susceptibility_by_attribute})
