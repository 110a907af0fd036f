-- The normalized step of every usable example at the weights 0.1, 0.2, ..., 1.2.
WITH used AS (
    SELECT * FROM examples
    WHERE isfinite(label) AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
),
predicted AS (
    SELECT *, list_reduce(list_transform(features, lambda x, i: x * (i / 10)), lambda total, term: total + term)
        AS prediction
    FROM used
),
measured AS (
    SELECT row_id, list_sum(list_transform(features, lambda x: pow(x * (2 * (prediction - label)), 2))) AS square
    FROM predicted
)
SELECT row_id, sqrt(square) AS gradient_norm, 0.0025 * (1 / sqrt(square + 1e-8)) AS rate,
    rate * gradient_norm AS step_length
FROM measured
