WITH RECURSIVE rooted (emp_id, top_emp_id, depth) AS (
    SELECT emp_id, emp_id, 0 FROM employees own ANTI JOIN employees boss ON boss.emp_id = own.manager_id
    UNION ALL
    SELECT employees.emp_id, top_emp_id, depth + 1 FROM rooted JOIN employees ON manager_id = rooted.emp_id
),
above (emp_id, report_id) AS (
    SELECT emp_id, emp_id FROM employees
    UNION
    SELECT manager_id, report_id FROM above JOIN employees USING (emp_id)
)
SELECT emp_id, top_emp_id, depth, depth IS NULL AS in_cycle, count(*) - 1 AS total_reports
FROM employees JOIN above USING (emp_id) LEFT JOIN rooted USING (emp_id)
GROUP BY ALL
