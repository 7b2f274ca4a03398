WITH keyed (rule_name, row_id, held) AS (
    SELECT 'customer_iin', customer_id, iin FROM bank_customers
    UNION SELECT 'account_number', account_id, account_number FROM bank_accounts
    UNION SELECT 'employee_email', emp_id, email FROM employees
    UNION SELECT 'assignment_pair', assignment_id, emp_id || '/' || project_id FROM assignments
)
SELECT rule_name, row_id, 'duplicate' AS problem, count(*) OVER sharing AS group_size,
    min(row_id) OVER sharing AS first_row_id
FROM keyed WHERE held IS NOT NULL
WINDOW sharing AS (PARTITION BY rule_name, held)
QUALIFY group_size > 1
UNION ALL
SELECT rule_name, row_id, 'null_key', NULL, NULL FROM keyed WHERE held IS NULL AND rule_name = 'assignment_pair'
