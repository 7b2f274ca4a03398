SELECT c_custkey, count(DISTINCT o_orderkey) AS orders_deleted, count(l_orderkey) AS lines_deleted
FROM customer LEFT JOIN orders ON o_custkey = c_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_acctbal < 0
GROUP BY ALL
