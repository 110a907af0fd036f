-- The element-wise sum of each pair of vectors, null if their lengths differ.
SELECT
    pair_id,
    coalesce(len(left_vec) <> len(right_vec), false) AS mismatch,
    CASE WHEN len(left_vec) = len(right_vec) THEN list_transform(left_vec, lambda x, i: x + right_vec[i]) END
        AS sum_vec
FROM vector_pairs
