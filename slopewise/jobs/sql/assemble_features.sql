-- One example per order: a constant and the total quantity against the total price.
SELECT l_orderkey AS row_id, [1, sum(l_quantity) / 100] AS features, sum(l_extendedprice) / 100000 AS label
FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
GROUP BY l_orderkey
