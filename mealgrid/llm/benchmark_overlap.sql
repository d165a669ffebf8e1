WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i + 1:i + 10], ' '))) AS phrase
    FROM worded WHERE is_item AND len(words) > 0),
document_windows AS (
    SELECT id AS doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest(list_transform(range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' '))) AS phrase
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
    FROM document_windows JOIN item_windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS words, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hit_words GROUP BY doc_id)
SELECT w.id AS doc_id, len(w.words) AS n_words, coalesce(h.words, 0) AS n_hit, coalesce(h.items, 0) AS n_items,
    sha256(coalesce(h.listed, '')) AS items_sha256, h.doc_id IS NOT NULL AS contaminated
FROM worded w LEFT JOIN hits h ON h.doc_id = w.id WHERE NOT w.is_item
