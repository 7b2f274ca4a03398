SELECT emp_id, department, salary AS old_salary,
    if(department = 'IT', salary + 5000, round(salary * 1.15, 2))::decimal(12, 2) AS new_salary,
    status AS old_status, if(department = 'IT', status, 'Promoted') AS new_status
FROM employees
WHERE department IN ('IT', 'Sales')
