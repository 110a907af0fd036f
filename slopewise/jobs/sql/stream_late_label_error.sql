-- The labels that came from 1 hour before to 72 hours after their prediction, per UTC day.
WITH predictions AS (
    SELECT DISTINCT row_id, epoch_us(arrived_at) AS micros, 1.5 * v1 + v2 AS prediction
    FROM observations
    WHERE isfinite(v1) AND isfinite(v2)
),
updates AS (
    SELECT DISTINCT update_id, row_id, epoch_us(arrived_at) AS micros, w FROM label_updates WHERE isfinite(w)
)
SELECT
    CAST(make_timestamp(updates.micros) AS DATE) AS arrival_day,
    count(prediction) AS n_matched,
    count(*) - count(prediction) AS n_unmatched,
    avg(pow(prediction - w, 2)) AS mse
FROM updates
LEFT JOIN predictions ON updates.row_id = predictions.row_id
    AND updates.micros - predictions.micros BETWEEN -3600000000 AND 72 * 3600000000
GROUP BY arrival_day
