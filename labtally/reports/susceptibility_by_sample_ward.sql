-- Monthly antibiotic results per organism, by sample and ward.
WITH contributions AS (${susceptibility_contributions})
SELECT * FROM (${monthly_report})
