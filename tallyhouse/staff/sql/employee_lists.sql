WITH recent AS (FROM employees WHERE hire_date > date '2020-01-01'),
high AS (FROM employees WHERE salary > 65000),
it AS (FROM employees WHERE department = 'IT'),
sales AS (SELECT salary FROM employees WHERE department = 'Sales'),
listed AS (
    SELECT 'recent_hires' AS list_name, * FROM recent
    UNION ALL SELECT 'mid_salary', * FROM employees WHERE salary >= 60000 AND salary <= 70000
    UNION ALL SELECT 's_or_j', * FROM employees WHERE last_name[1] IN ('S', 'J')
    UNION ALL SELECT 'managed_it', * FROM it WHERE manager_id IS NOT NULL
    UNION ALL SELECT 'high_or_recent', * FROM (FROM high UNION FROM recent)
    UNION ALL SELECT 'it_and_high', * FROM (FROM it INTERSECT FROM high)
    UNION ALL SELECT 'above_any_sales', * FROM employees WHERE salary > ANY (FROM sales)
)
SELECT list_name, emp_id, salary FROM listed
