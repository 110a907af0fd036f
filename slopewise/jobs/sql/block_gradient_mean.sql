-- The mean gradient of each block of observations at the weights (1.5, 1).
WITH used AS (
    SELECT DISTINCT * FROM observations WHERE isfinite(v1) AND isfinite(v2) AND isfinite(w)
)
SELECT
    CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id,
    count(*) AS n_rows,
    avg(v1 * 2 * (1.5 * v1 + v2 - w)) AS gradient_1,
    avg(v2 * 2 * (1.5 * v1 + v2 - w)) AS gradient_2
FROM used
GROUP BY block_id
