-- At most 5000 lines per label, those with the smallest key hash.
WITH lines AS (
    SELECT file_path, line_no, regexp_extract(file_path, 'txt/([^/]+)/', 1) AS label,
           regexp_replace(regexp_replace(line, '\s+$', ''), '<.*?>|[\p{Nd}\t]|[[:punct:]]', '', 'g') AS text
    FROM corpus_lines
), labeled AS (SELECT * FROM lines WHERE text <> ''), sampled AS (
    SELECT file_path, line_no, label, text FROM (
        SELECT *, row_number() OVER (
            PARTITION BY label
            ORDER BY ('0x' || substr(md5('42:' || file_path || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT,
                     file_path, line_no) AS r
        FROM labeled) WHERE r <= 5000
)
SELECT * FROM sampled
