-- The prediction and the gradient of every example at the weights 0.1, 0.2, ..., 1.2.
WITH predicted AS (
    SELECT *, CASE WHEN len(features) = 12 THEN
        list_reduce(list_transform(features, lambda x, i: x * (i / 10)), lambda total, term: total + term)
    END AS prediction
    FROM examples
)
SELECT
    row_id, prediction,
    CASE WHEN prediction - label IS NOT NULL THEN list_transform(features, lambda x: x * (2 * (prediction - label)))
    END AS gradient
FROM predicted
