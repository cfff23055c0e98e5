-- Every catalogue business each requesting user has not rated.
SELECT u.user_id, b.business_id
FROM (SELECT DISTINCT user_id FROM rating_payloads) u CROSS JOIN (SELECT DISTINCT business_id FROM businesses) b
WHERE NOT EXISTS (SELECT 1 FROM ratings r
                  WHERE r.user_id = u.user_id AND r.business_id = b.business_id AND r.stars IS NOT NULL)
