SELECT emp_id, first_name, last_name, status, trim(phone, ' ')[:20] AS phone, round(salary)::int AS salary,
    try_cast(age AS smallint) AS age, NULL::varchar AS middle_name, false AS is_remote
FROM employees
