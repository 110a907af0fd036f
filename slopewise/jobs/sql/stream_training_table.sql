-- The stored and the quarantined observations per UTC day of arrival and block.
WITH checked AS (
    SELECT DISTINCT *, coalesce(isfinite(v1) AND isfinite(v2) AND isfinite(w), false) AS usable FROM observations
)
SELECT
    CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day,
    CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id,
    count(*) FILTER (usable) AS n_stored,
    count(*) FILTER (NOT usable) AS n_quarantined,
    sum(w) FILTER (usable) AS label_sum
FROM checked
GROUP BY arrival_day, block_id
