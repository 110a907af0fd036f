-- The summed gradient of each block of examples at the weights 0.1, 0.2, ..., 1.2.
WITH used AS (
    SELECT * FROM examples
    WHERE isfinite(label) AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
),
elements AS (
    SELECT
        CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id,
        CAST(generate_subscripts(features, 1) AS INTEGER) AS feature_no,
        unnest(features) * 2 * residual AS gradient
    FROM (SELECT *, list_sum(list_transform(features, lambda x, i: x * (i / 10))) - label AS residual FROM used)
)
SELECT block_id, feature_no, count(*) AS n_rows, sum(gradient) AS gradient_sum
FROM elements
GROUP BY block_id, feature_no
