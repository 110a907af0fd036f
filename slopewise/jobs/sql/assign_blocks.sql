-- Every example with its block.
SELECT row_id, CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id, features, label
FROM examples
