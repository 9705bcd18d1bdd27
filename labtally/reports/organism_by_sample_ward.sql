-- Monthly organisms by sample and ward.
WITH contributions AS (${organism_contributions})
SELECT * FROM (${monthly_report})
