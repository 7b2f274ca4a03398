"""Data-quality rules and key constraints that drive the reports in ``checks``."""

from tallyhouse.operators.constraints import (
    Check,
    ForeignKey,
    Unique,
    fits_type,
    max_length,
    required,
)

ROW_RULES = {
    "employees": [
        required("name_required", "first_name", "last_name"),
        required("email_required", "email"),
        Check("age_range", "age BETWEEN 18 AND 65"),
        fits_type("age_smallint", "age", "smallint"),
        Check("salary_positive", "salary > 0"),
        max_length("name_length", 50, "first_name", "last_name"),
        max_length("email_length", 100, "email"),
    ],
    "projects": [
        Check("dates_ordered", "end_date > start_date"),
        Check("budget_not_negative", "budget >= 0"),
        fits_type("budget_precision", "budget", "decimal(10,2)"),
    ],
    "assignments": [Check("hours_positive", "hours_worked > 0")],
}

KEYS = {
    "bank_customers": [Unique("customer_iin", ("iin",))],
    "bank_accounts": [Unique("account_number", ("account_number",))],
    "employees": [Unique("employee_email", ("email",))],
    "assignments": [Unique("assignment_pair", ("emp_id", "project_id"), primary=True)],
}

FOREIGN_KEYS = {
    "bank_accounts": [ForeignKey("account_holder", "customer_id", "bank_customers")],
    "bank_transactions": [
        ForeignKey("sender", "from_account_id", "bank_accounts"),
        ForeignKey("receiver", "to_account_id", "bank_accounts"),
    ],
    "employees": [
        ForeignKey("employee_department", "dept_id", "departments"),
        ForeignKey("employee_manager", "manager_id", "employees"),
    ],
    "departments": [ForeignKey("department_head", "manager_id", "employees")],
    "projects": [ForeignKey("project_department", "dept_id", "departments")],
    "assignments": [
        ForeignKey("assigned_employee", "emp_id", "employees"),
        ForeignKey("assigned_project", "project_id", "projects"),
    ],
}

KEY_CANDIDATES = {
    "employees": [
        ("emp_id",),
        ("email",),
        ("phone",),
        ("emp_id", "last_name"),
        ("emp_id", "department"),
        ("phone", "department"),
    ],
    "assignments": [
        ("assignment_id",),
        ("emp_id", "project_id"),
        ("emp_id", "project_id", "assignment_date"),
    ],
}
