WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
linked AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION SELECT r.doc_id, l.other_id FROM reached r JOIN linked l ON l.doc_id = r.other_id)
SELECT doc_id, (SELECT count(*) FROM shingled s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other_id) AS component_id,
    (SELECT count(*) FROM linked l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
