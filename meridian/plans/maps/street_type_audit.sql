-- Distinct street names whose final word is not an expected street type.
WITH streets AS (
    SELECT t.v AS street FROM map_elements, unnest(tags) AS u(t)
    WHERE kind IN ('node', 'way') AND t.k = 'addr:street' AND t.v IS NOT NULL
)
SELECT DISTINCT street_type, street FROM (
    SELECT regexp_extract(street, '\b\S+\.?$', 0) AS street_type, street FROM streets)
WHERE street_type <> '' AND street_type NOT IN ('Street', 'Avenue', 'Boulevard', 'Drive', 'Court', 'Place', 'Loop',
                                                'Square', 'Lane', 'Road', 'Trail', 'Parkway', 'Commons', 'Terrace')
