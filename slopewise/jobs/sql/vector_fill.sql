-- Vectors of zeros and of the factor, as long as each left vector.
SELECT
    pair_id,
    list_transform(left_vec, lambda x: CAST(0 AS DOUBLE)) AS zero_vec,
    CASE WHEN factor IS NOT NULL THEN list_transform(left_vec, lambda x: factor) END AS constant_vec
FROM vector_pairs
