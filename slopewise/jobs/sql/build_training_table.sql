-- The distinct usable observations as blocked examples.
WITH used AS (
    SELECT DISTINCT * FROM observations WHERE isfinite(v1) AND isfinite(v2) AND isfinite(w)
)
SELECT row_id, CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id, [v1, v2] AS features, w AS label
FROM used
