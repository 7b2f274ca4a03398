WITH sheet AS (SELECT DISTINCT assignment_id AS row_id, columns(*)::varchar FROM assignments),
cells AS (FROM sheet UNPIVOT INCLUDE NULLS (value FOR name IN (columns(* EXCLUDE row_id)))),
combinations AS (
    SELECT one.name AS determinant, other.name AS dependent, one.value, other.value AS determined, count(*) AS n
    FROM cells AS one JOIN cells AS other USING (row_id) GROUP BY ALL
),
per_value AS (SELECT determinant, dependent, value, sum(n) AS n_rows, max(n) AS n_kept FROM combinations GROUP BY ALL),
names AS (SELECT list(column_name) AS listed FROM (DESCRIBE assignments)),
pairs AS (
    SELECT determinant, unnest(listed) AS dependent FROM (SELECT unnest(listed) AS determinant, listed FROM names)
)
SELECT determinant, dependent, coalesce(sum(n_rows), 0)::bigint AS row_count, count(n_rows) AS determinant_count,
    coalesce(sum(n_rows - n_kept), 0)::bigint AS violating_rows,
    CASE WHEN violating_rows = 0 THEN 'holds' WHEN 100 * violating_rows <= row_count THEN 'nearly' ELSE 'none' END
        AS finding
FROM pairs LEFT JOIN per_value USING (determinant, dependent)
WHERE determinant != dependent
GROUP BY determinant, dependent
