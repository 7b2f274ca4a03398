WITH named AS (SELECT *, first_name || ' ' || last_name AS full_name FROM employees)
SELECT emp_id, full_name, upper(replace(full_name, 'ß', 'ss')) AS upper_name,
    length(last_name)::int AS last_name_length, ifnull(email, 'No email provided') AS contact,
    email[:3] AS email_prefix,
    (((salary * 100 + sign(salary) * 6)::bigint // 12) * 0.01)::decimal(10, 2) AS monthly_salary,
    (salary * 0.1)::decimal(12, 4) AS raise_amount, year(hire_date)::int AS hire_year,
    year(age(date '2025-06-30', hire_date))::int AS years_with_company,
    (SELECT boss.full_name FROM named boss WHERE boss.emp_id = named.manager_id) AS manager_name
FROM named
