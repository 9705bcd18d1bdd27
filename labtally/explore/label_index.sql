-- The labels in English order. A sort key tells letters apart up to its first byte 01.
WITH labels AS (
    SELECT so AS label, CAST(sum(count) AS BIGINT) AS events, icu_sort_key(so, 'en') AS sort_key
    FROM (${organism_sample_labels})
    GROUP BY so
), listed AS (
    SELECT row_number() OVER (ORDER BY sort_key, label) AS position, label, events,
           regexp_extract(sort_key, '^((?:..)*?)01', 1) AS letters
    FROM labels
)
SELECT position, label, events,
       first_value(label) OVER (PARTITION BY letters ORDER BY events DESC, position) AS heading
FROM listed
