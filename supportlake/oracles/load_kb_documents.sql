WITH m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY doc_title ASC NULLS LAST, doc_type ASC NULLS LAST,
           path ASC NULLS LAST) AS rn
    FROM kb_manifest) WHERE rn = 1)
SELECT m.doc_id, m.doc_title, m.doc_type,
       replace(replace(f.content, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS content
FROM m JOIN kb_files f ON f.path = m.path
