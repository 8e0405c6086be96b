-- Compares every pair of documents that share a shingle, and follows the links to their end.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[start:start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingles
    FROM worded WHERE len(words) > 0
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), linked AS (
    SELECT ours.doc_id, theirs.doc_id AS other_id
    FROM held ours JOIN held theirs USING (shingle)
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 100 * count(*) >= 80 * (ours.size + theirs.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, linked.other_id FROM reached JOIN linked ON linked.doc_id = reached.other_id
)
SELECT doc_id, ifnull(any_value(len(shingles)), 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN shingled USING (doc_id)
GROUP BY doc_id
