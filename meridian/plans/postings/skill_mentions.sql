-- Distinct postings naming each skill of the taxonomy (consecutive lower-cased words).
WITH trimmed AS (
    SELECT CASE WHEN regexp_replace(jobkey, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(jobkey, '^\s+|\s+$', '', 'g') END AS jobkey, CASE WHEN regexp_replace(jobtitle, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(jobtitle, '^\s+|\s+$', '', 'g') END AS jobtitle, CASE WHEN regexp_replace(company, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(company, '^\s+|\s+$', '', 'g') END AS company, CASE WHEN regexp_replace(city, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(city, '^\s+|\s+$', '', 'g') END AS city,
           CASE WHEN regexp_replace(state, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(state, '^\s+|\s+$', '', 'g') END AS state, CASE WHEN regexp_replace(date, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(date, '^\s+|\s+$', '', 'g') END AS date, CASE WHEN regexp_replace(snippet, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(snippet, '^\s+|\s+$', '', 'g') END AS snippet, CASE WHEN regexp_replace(url, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(url, '^\s+|\s+$', '', 'g') END AS url,
           CASE WHEN regexp_replace(formatted_relative_time, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(formatted_relative_time, '^\s+|\s+$', '', 'g') END AS formatted_relative_time, latitude, longitude
    FROM postings
), cleaned AS (
    SELECT DISTINCT replace(jobkey, '|', '') AS jobkey, replace(replace(jobtitle, '/', ' '), '|', '') AS jobtitle,
           replace(replace(company, '/', ' '), '|', '') AS company, replace(city, '|', '') AS city,
           replace(state, '|', '') AS state,
           try_strptime(regexp_replace(replace(date, '|', ''), '^[A-Za-z]+,\s*', ''), '%d %b %Y %H:%M:%S GMT') AS posted_at,
           regexp_replace(replace(snippet, '|', ''), '[\r\n]+', ' ', 'g') AS snippet, replace(url, '|', '') AS url,
           latitude, longitude, replace(formatted_relative_time, '|', '') AS formatted_relative_time
    FROM trimmed
), worded AS (
    SELECT jobkey,
           list_filter(regexp_split_to_array(lower(concat_ws(' ', regexp_replace(jobtitle, '<.*?>', '', 'g'),
                                                              regexp_replace(snippet, '<.*?>', '', 'g'))),
                                             '[^\p{L}\p{Nd}]+'), lambda w: w <> '') AS ws
    FROM cleaned
), grams AS (
    SELECT DISTINCT jobkey, g FROM (
        SELECT jobkey, unnest(ws) AS g FROM worded
        UNION ALL
        SELECT jobkey, unnest([ws[i] || ' ' || ws[i + 1] FOR i IN range(1, len(ws))]) AS g FROM worded)
), taxonomy(category, skill, g) AS (
    VALUES ('language', 'R', 'r'), ('language', 'Python', 'python'), ('language', 'Java', 'java'),
           ('language', 'Ruby', 'ruby'), ('language', 'Perl', 'perl'), ('language', 'JavaScript', 'javascript'),
           ('database', 'SQL', 'sql'), ('database', 'MySQL', 'mysql'), ('database', 'PostgreSQL', 'postgresql'),
           ('database', 'SQL Server', 'sql server'), ('database', 'NoSQL', 'nosql'), ('database', 'MongoDB', 'mongodb'),
           ('big_data', 'Hadoop', 'hadoop'), ('big_data', 'MapReduce', 'mapreduce'), ('big_data', 'Hive', 'hive'),
           ('big_data', 'Pig', 'pig'), ('big_data', 'Spark', 'spark'),
           ('analytics', 'Excel', 'excel'), ('analytics', 'SAS', 'sas'), ('analytics', 'Tableau', 'tableau')
)
SELECT t.category, t.skill, count(DISTINCT g.jobkey)::BIGINT AS n_docs
FROM taxonomy t LEFT JOIN grams g ON g.g = t.g
GROUP BY t.category, t.skill
