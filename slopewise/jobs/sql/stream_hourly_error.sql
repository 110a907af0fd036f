-- The error of each source's latest weights per UTC hour of measurement.
WITH used AS (
    SELECT DISTINCT * FROM observations WHERE isfinite(v1) AND isfinite(v2) AND isfinite(w)
),
versions AS (
    SELECT * FROM start_weights WHERE len(weights) = 2 AND isfinite(weights[1]) AND isfinite(weights[2])
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY valid_from DESC, state_id DESC) = 1
)
SELECT
    CAST(date_trunc('hour', make_timestamp(epoch_us(observed_at))) AS TIMESTAMP) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(observed_at) > 3600000000) AS n_late,
    avg(v1 * weights[1] + v2 * weights[2] - w) AS bias,
    avg(pow(v1 * weights[1] + v2 * weights[2] - w, 2)) AS mse
FROM used JOIN versions USING (source_id)
WHERE observed_at IS NOT NULL
GROUP BY hour_start
