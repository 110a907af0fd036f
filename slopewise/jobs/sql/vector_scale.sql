-- Each left vector times its factor.
SELECT pair_id, CASE WHEN factor IS NOT NULL THEN list_transform(left_vec, lambda x: x * factor) END AS scaled_vec
FROM vector_pairs
