-- The delivered, distinct and usable observations in each of twelve blocks.
WITH sizes AS (
    SELECT
        CAST((row_id % 12 + 12) % 12 AS INTEGER) AS block_id,
        count(*) AS n_delivered,
        count(DISTINCT row_id) AS n_rows,
        count(DISTINCT row_id) FILTER (isfinite(v1) AND isfinite(v2) AND isfinite(w)) AS n_usable
    FROM observations
    GROUP BY block_id
)
SELECT *, CAST(count(*) OVER () AS INTEGER) AS n_blocks, CAST(sum(n_usable) OVER () AS BIGINT) AS total_usable
FROM sizes
