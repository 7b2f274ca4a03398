WITH paired AS (
    SELECT dept_id, dept_name, location, count(emp_id) AS heads, count(DISTINCT emp_id) AS people,
        count(project_id) AS listed, count(salary) AS paid, (sum(salary) * 100)::hugeint AS pay_cents,
        (sum(projects.budget) * 100)::hugeint AS budget_cents
    FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id)
    GROUP BY ALL
),
divided AS (
    SELECT *, [
        coalesce((2 * part[1] + sign(part[1]) * part[2]) // nullif(2 * part[2], 0), 0)::decimal(36, 0) * 0.01
        FOR part IN [[pay_cents, paid], [budget_cents, heads], [budget_cents, people * people], [budget_cents, 1]]
    ] AS rounded
    FROM paired
)
SELECT dept_id, dept_name, location, heads AS employee_count, rounded[1]::decimal(10, 2) AS avg_salary,
    listed AS active_projects, rounded[4] AS total_project_budget, rounded[2] AS budget_per_employee,
    rounded[3] AS true_budget_per_employee
FROM divided
