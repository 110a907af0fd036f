-- The embeddings in the schema of examples.
SELECT vec_id AS row_id, CAST(embedding AS DOUBLE[]) AS features, CAST(label AS DOUBLE) AS label
FROM embeddings
