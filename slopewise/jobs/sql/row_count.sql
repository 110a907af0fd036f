-- The usable observations per block and in all.
WITH used AS (
    SELECT DISTINCT * FROM observations WHERE isfinite(v1) AND isfinite(v2) AND isfinite(w)
)
SELECT block_id, count(*) AS n_rows
FROM (SELECT CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id FROM used)
GROUP BY ROLLUP (block_id)
HAVING count(*) > 0
