-- Every benchmark item scored against every document that shares a term with it.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), uses AS (
    SELECT is_item, id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), corpus AS (
    SELECT count(DISTINCT id) AS size, count(*) AS total FROM uses WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM uses
    WHERE NOT is_item
    GROUP BY id, term
), scored AS (
    SELECT id AS item_id, doc_id,
           sum(CAST(floor(1000 * ln((2 * size + 2) / (2 * df + 1))) AS BIGINT)
               * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * size // total)))) AS score
    FROM uses JOIN postings USING (term), corpus
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, CAST(score AS BIGINT) AS score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
