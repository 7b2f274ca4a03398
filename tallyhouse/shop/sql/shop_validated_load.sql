WITH customers AS (
    SELECT *, NOT is_bad AND (mode = 'quarantine' OR NOT bool_or(is_bad) OVER (PARTITION BY mode)) AS loads
    FROM (SELECT unnest(['reject', 'quarantine']) AS mode, c_custkey AS id, c_name IS NULL AS is_bad FROM customer)
),
parts AS (
    SELECT *, NOT is_bad AND (mode = 'quarantine' OR NOT bool_or(is_bad) OVER (PARTITION BY mode)) AS loads
    FROM (
        SELECT unnest(['reject', 'quarantine']) AS mode, p_partkey AS id,
            (p_name IS NULL OR p_retailprice < 0 OR p_size <= 0) IS TRUE AS is_bad
        FROM part
    )
),
placed AS (
    SELECT *, NOT is_bad AND (mode = 'quarantine' OR NOT bool_or(is_bad) OVER (PARTITION BY mode)) AS loads
    FROM (
        SELECT offered.mode, o_orderkey AS id,
            (o_orderdate IS NULL OR o_totalprice < 0 OR o_orderstatus NOT IN ('O', 'F')
                OR o_custkey IS NOT NULL AND loads IS NOT TRUE) IS TRUE AS is_bad
        FROM (SELECT unnest(['reject', 'quarantine']) AS mode, * FROM orders) offered
        LEFT JOIN customers ON customers.mode = offered.mode AND customers.id = o_custkey
    )
),
lines AS (
    SELECT *, NOT is_bad AND (mode = 'quarantine' OR NOT bool_or(is_bad) OVER (PARTITION BY mode)) AS loads
    FROM (
        SELECT offered.mode, l_orderkey AS id,
            (l_quantity <= 0 OR l_extendedprice <= 0 OR placed.loads IS NOT TRUE
                OR l_partkey IS NOT NULL AND parts.loads IS NOT TRUE) IS TRUE AS is_bad
        FROM (SELECT unnest(['reject', 'quarantine']) AS mode, * FROM lineitem) offered
        LEFT JOIN placed ON placed.mode = offered.mode AND placed.id = l_orderkey
        LEFT JOIN parts ON parts.mode = offered.mode AND parts.id = l_partkey
    )
),
judged AS (
    SELECT 'customer' AS table_name, * FROM customers
    UNION ALL SELECT 'part', * FROM parts
    UNION ALL SELECT 'orders', * FROM placed
    UNION ALL SELECT 'lineitem', * FROM lines
    UNION ALL SELECT unnest(['customer', 'part', 'orders', 'lineitem']), mode, NULL, false, false
    FROM (SELECT unnest(['reject', 'quarantine']) AS mode)
)
SELECT mode, table_name, count(id) AS offered_rows, count(*) FILTER (is_bad) AS bad_rows,
    count(*) FILTER (loads) AS loaded_rows
FROM judged GROUP BY ALL
