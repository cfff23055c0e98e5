-- The street-type audit over normalized street names.
WITH streets AS (
    SELECT t.v AS street FROM map_elements, unnest(tags) AS u(t)
    WHERE kind IN ('node', 'way') AND t.k = 'addr:street' AND t.v IS NOT NULL
), normalized AS (
    SELECT street,
           CASE WHEN regexp_extract(street, '\b\S+\.?$', 0) IN ('St', 'St.', 'Rd', 'Rd.', 'Ave', 'Ave.')
                THEN substr(street, 1, length(street) - length(regexp_extract(street, '\b\S+\.?$', 0)))
                     || CASE regexp_extract(street, '\b\S+\.?$', 0)
                            WHEN 'St' THEN 'Street' WHEN 'St.' THEN 'Street' WHEN 'Rd' THEN 'Road'
                            WHEN 'Rd.' THEN 'Road' ELSE 'Avenue' END
                ELSE street END AS normalized
    FROM (SELECT DISTINCT street FROM streets)
)
SELECT DISTINCT street_type, street FROM (
    SELECT regexp_extract(street, '\b\S+\.?$', 0) AS street_type, street FROM (SELECT normalized AS street FROM normalized))
WHERE street_type <> '' AND street_type NOT IN ('Street', 'Avenue', 'Boulevard', 'Drive', 'Court', 'Place', 'Loop',
                                                'Square', 'Lane', 'Road', 'Trail', 'Parkway', 'Commons', 'Terrace')
