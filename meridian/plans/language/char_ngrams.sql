-- Character 1- to 3-gram counts per line, taken within white-space separated words.
WITH lines AS (
    SELECT file_path, line_no, regexp_extract(file_path, 'txt/([^/]+)/', 1) AS label,
           regexp_replace(regexp_replace(line, '\s+$', ''), '<.*?>|[\p{Nd}\t]|[[:punct:]]', '', 'g') AS text
    FROM corpus_lines
), labeled AS (SELECT * FROM lines WHERE text <> ''), words AS (
    SELECT file_path, line_no, list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> '') AS ws FROM labeled
), grams AS (
    SELECT file_path, line_no,
           unnest(flatten([flatten([[substr(w, i + 1, n) FOR i IN range(length(w) - n + 1)]
                                    FOR n IN range(1, least(3, length(w)) + 1)]) FOR w IN ws])) AS gram
    FROM words
)
SELECT file_path, line_no, gram, count(*)::BIGINT AS n FROM grams GROUP BY file_path, line_no, gram
