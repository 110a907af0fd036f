-- Two noise-free lines, each with as many rows as there are observations.
WITH ids AS (SELECT row_number() OVER () AS row_id FROM observations)
SELECT
    feature_offset, row_id,
    CAST(row_id AS DOUBLE) AS v1, CAST(row_id + feature_offset AS DOUBLE) AS v2, CAST(5 * row_id + 2 AS DOUBLE) AS w
FROM (SELECT unnest([1, 5]) AS feature_offset, row_id FROM ids)
