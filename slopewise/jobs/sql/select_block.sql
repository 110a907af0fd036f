-- The examples of block 3.
SELECT row_id, CAST((row_id % 10 + 10) % 10 AS INTEGER) AS block_id, features, label
FROM examples
WHERE block_id = 3
