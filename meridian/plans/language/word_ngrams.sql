-- Word 1-gram and 3-gram counts per line (lower-cased, split at white space).
WITH lines AS (
    SELECT file_path, line_no, regexp_extract(file_path, 'txt/([^/]+)/', 1) AS label,
           regexp_replace(regexp_replace(line, '\s+$', ''), '<.*?>|[\p{Nd}\t]|[[:punct:]]', '', 'g') AS text
    FROM corpus_lines
), labeled AS (SELECT * FROM lines WHERE text <> ''), words AS (
    SELECT file_path, line_no, list_filter(regexp_split_to_array(lower(text), '\s+'), lambda w: w <> '') AS ws
    FROM labeled
), grams AS (
    SELECT file_path, line_no, 1 AS size, unnest(ws) AS gram FROM words
    UNION ALL
    SELECT file_path, line_no, 3 AS size,
           unnest([array_to_string(ws[i + 1:i + 3], ' ') FOR i IN range(len(ws) - 2)]) AS gram
    FROM words WHERE len(ws) >= 3
)
SELECT file_path, line_no, CAST(size AS INTEGER) AS size, gram, count(*)::BIGINT AS n
FROM grams GROUP BY file_path, line_no, size, gram
