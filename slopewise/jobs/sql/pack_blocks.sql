-- The usable examples in records of about 100.
WITH used AS (
    SELECT * FROM examples
    WHERE isfinite(label) AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
),
counted AS (SELECT *, (count(*) OVER () + 99) // 100 AS blocks FROM used)
SELECT
    CAST((row_id % blocks + blocks) % blocks AS INTEGER) AS block_id,
    count(*) AS n_rows,
    list(struct_pack(row_id, features, label) ORDER BY row_id) AS members
FROM counted
GROUP BY block_id
