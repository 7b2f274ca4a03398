WITH named AS (SELECT *, first_name || ' ' || last_name AS emp_name FROM employees)
SELECT lower(department) AS view_name, emp_id, emp_name, dept_id, salary
FROM named WHERE department IN ('HR', 'IT')
UNION ALL
SELECT 'finance', emp_id, emp_name, NULL, salary FROM named
