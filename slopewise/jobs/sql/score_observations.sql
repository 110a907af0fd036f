-- Every observation scored with the weights that its source had when it was measured.
WITH versions AS (
    SELECT * FROM start_weights WHERE len(weights) = 2 AND isfinite(weights[1]) AND isfinite(weights[2])
    QUALIFY row_number() OVER (PARTITION BY source_id, valid_from ORDER BY state_id DESC) = 1
)
SELECT
    row_id, state_id,
    CASE WHEN isfinite(v1) AND isfinite(v2) THEN v1 * weights[1] + v2 * weights[2] END AS prediction,
    CASE WHEN isfinite(w) THEN prediction - w END AS residual
FROM (SELECT DISTINCT * FROM observations) AS seen
ASOF LEFT JOIN versions ON seen.source_id = versions.source_id AND seen.observed_at >= versions.valid_from
