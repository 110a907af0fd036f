-- How many of twelve blocks hold examples.
SELECT count(DISTINCT (row_id % 12 + 12) % 12) AS n_blocks
FROM examples
