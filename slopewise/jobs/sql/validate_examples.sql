-- What, if anything, keeps each example from training.
WITH measured AS (
    SELECT *, list_position(list_transform(features, lambda x: coalesce(isfinite(x), false)), false) AS first_bad
    FROM examples
)
SELECT
    row_id,
    CASE
        WHEN features IS NULL THEN 'no_features'
        WHEN len(features) <> 12 THEN 'bad_length'
        WHEN first_bad IS NOT NULL THEN 'bad_element'
        WHEN label IS NULL THEN 'no_label'
        WHEN NOT isfinite(label) THEN 'bad_label'
        ELSE 'ok'
    END AS status,
    CAST(len(features) AS INTEGER) AS n_features,
    CAST(first_bad AS INTEGER) AS first_bad
FROM measured
