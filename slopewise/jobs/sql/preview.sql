-- The 20 observations with the smallest ids.
SELECT DISTINCT row_id, CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id, v1, v2, w
FROM observations
ORDER BY row_id
LIMIT 20
