-- The usable examples in visiting order.
WITH used AS (
    SELECT * FROM examples
    WHERE isfinite(label) AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
)
SELECT row_id, CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id, features, label
FROM used
ORDER BY block_id, row_id
