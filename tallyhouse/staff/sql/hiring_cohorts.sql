SELECT year(hire_date)::int AS hire_year, count(*) AS hired_count,
    count(*) FILTER (status = 'Active') AS active_count, sum(salary) AS salary_sum
FROM employees WHERE hire_date >= date '2020-01-01' GROUP BY ALL
