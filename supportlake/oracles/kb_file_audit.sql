WITH m AS (SELECT path, min(doc_id) AS doc_id, count(*) AS entries FROM kb_manifest GROUP BY path),
f AS (SELECT path, max(size_bytes) AS size_bytes FROM kb_files GROUP BY path)
SELECT coalesce(m.path, f.path) AS path, m.doc_id, m.path IS NOT NULL AS in_manifest, f.path IS NOT NULL AS file_present,
       coalesce(m.entries, 0) AS entries, f.size_bytes
FROM m FULL OUTER JOIN f ON m.path = f.path
