-- The dot product of each pair of vectors, summed left to right, null if their lengths differ.
SELECT
    pair_id,
    coalesce(len(left_vec) <> len(right_vec), false) AS mismatch,
    CASE WHEN len(left_vec) = len(right_vec) THEN list_reduce(
        list_prepend(CAST(0 AS DOUBLE), list_transform(left_vec, lambda x, i: x * right_vec[i])),
        lambda total, term: total + term
    ) END AS dot
FROM vector_pairs
