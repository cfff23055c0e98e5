-- Corpus lines labelled by folder; markup, digits, tabs and ASCII punctuation removed; empty lines dropped.
WITH lines AS (
    SELECT file_path, line_no, regexp_extract(file_path, 'txt/([^/]+)/', 1) AS label,
           regexp_replace(regexp_replace(line, '\s+$', ''), '<.*?>|[\p{Nd}\t]|[[:punct:]]', '', 'g') AS text
    FROM corpus_lines
), labeled AS (SELECT * FROM lines WHERE text <> '')
SELECT file_path, line_no, label, text FROM labeled
