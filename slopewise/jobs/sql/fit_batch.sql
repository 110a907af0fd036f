-- Ten epochs of full-batch descent on the observations.
WITH RECURSIVE used AS (
    SELECT DISTINCT * FROM observations WHERE isfinite(v1) AND isfinite(v2) AND isfinite(w)
),
trace AS (
    SELECT 0 AS epoch, CAST(0 AS DOUBLE) AS weight_1, CAST(0 AS DOUBLE) AS weight_2, count(*) AS n_rows,
        avg(v1 * v1) AS g11, avg(v1 * v2) AS g12, avg(v2 * v2) AS g22, avg(v1 * w) AS h1, avg(v2 * w) AS h2
    FROM used
    HAVING count(*) > 0
    UNION ALL
    SELECT
        epoch + 1,
        weight_1 - 1e-6 * 2 * (g11 * weight_1 + g12 * weight_2 - h1),
        weight_2 - 1e-6 * 2 * (g12 * weight_1 + g22 * weight_2 - h2),
        n_rows, g11, g12, g22, h1, h2
    FROM trace
    WHERE epoch < 10
)
SELECT epoch, n_rows, weight_1, weight_2 FROM trace WHERE epoch > 0
