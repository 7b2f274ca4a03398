SELECT emp_id, if(status = 'Inactive', 'archive', 'employees') AS stored_in, status, salary, hire_date
FROM employees
