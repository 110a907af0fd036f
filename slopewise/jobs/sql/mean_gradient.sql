-- The mean gradient of the wide examples when every weight is 0.25.
WITH used AS (
    SELECT * FROM wide_examples
    WHERE isfinite(label) AND len(features) = 512 AND len(list_filter(features, lambda x: isfinite(x))) = 512
),
elements AS (
    SELECT
        CAST(generate_subscripts(features, 1) AS INTEGER) AS feature_no,
        unnest(features) * 2 * residual AS element
    FROM (SELECT features, 0.25 * list_sum(features) - label AS residual FROM used)
)
SELECT feature_no, count(*) AS n_rows, avg(element) AS gradient
FROM elements
GROUP BY feature_no
