-- Each company's earliest posting (null dates last; ties by jobkey, url).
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
)
SELECT company, jobkey, jobtitle, posted_at, url FROM (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY posted_at IS NULL, posted_at, jobkey NULLS FIRST,
                                                               url NULLS FIRST, jobtitle NULLS FIRST) AS r
    FROM cleaned WHERE company IS NOT NULL)
WHERE r = 1
