WITH raised AS (
    SELECT emp_id, hire_date, round(salary * 1.1, 2)::decimal(12, 2) AS pay,
        if(pay > 60000 AND year(hire_date) < 2020, 'Senior', status) AS standing
    FROM employees
)
SELECT emp_id,
    if(standing = 'Inactive', 'Unassigned', if(pay > 80000, 'Management', if(pay >= 50000, 'Senior', 'Junior')))
        AS department,
    pay AS salary, standing AS status
FROM raised
WHERE pay IS NOT NULL AND standing IS DISTINCT FROM 'Terminated'
    AND (standing = 'Inactive' AND pay < 40000 AND hire_date > date '2023-01-01') IS NOT TRUE
