WITH links (table_name, column_name, row_id, missing_id, parent) AS (
    SELECT 'bank_accounts', 'customer_id', account_id, customer_id, 'customer' FROM bank_accounts
    UNION SELECT 'bank_transactions', 'from_account_id', transaction_id, from_account_id, 'account'
        FROM bank_transactions
    UNION SELECT 'bank_transactions', 'to_account_id', transaction_id, to_account_id, 'account'
        FROM bank_transactions
    UNION SELECT 'employees', 'dept_id', emp_id, dept_id, 'department' FROM employees
    UNION SELECT 'projects', 'dept_id', project_id, dept_id, 'department' FROM projects
    UNION SELECT 'employees', 'manager_id', emp_id, manager_id, 'employee' FROM employees
    UNION SELECT 'departments', 'manager_id', dept_id, manager_id, 'employee' FROM departments
    UNION SELECT 'assignments', 'emp_id', assignment_id, emp_id, 'employee' FROM assignments
    UNION SELECT 'assignments', 'project_id', assignment_id, project_id, 'project' FROM assignments
),
known (parent, missing_id) AS (
    SELECT 'customer', customer_id FROM bank_customers
    UNION ALL SELECT 'account', account_id FROM bank_accounts
    UNION ALL SELECT 'department', dept_id FROM departments
    UNION ALL SELECT 'employee', emp_id FROM employees
    UNION ALL SELECT 'project', project_id FROM projects
)
SELECT * EXCLUDE (parent) FROM links ANTI JOIN known USING (parent, missing_id) WHERE missing_id IS NOT NULL
