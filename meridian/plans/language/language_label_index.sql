-- Labels numbered 0..k-1 in ascending order.
WITH lines AS (
    SELECT file_path, line_no, regexp_extract(file_path, 'txt/([^/]+)/', 1) AS label,
           regexp_replace(regexp_replace(line, '\s+$', ''), '<.*?>|[\p{Nd}\t]|[[:punct:]]', '', 'g') AS text
    FROM corpus_lines
), labeled AS (SELECT * FROM lines WHERE text <> '')
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT label FROM labeled)
