"""Jobs for employee, department, project and assignment data."""

from tallyhouse.staff.administration import (
    database_backup,
    schema_migration,
    truncate_reload_projects,
)
from tallyhouse.staff.departments import (
    building_staff,
    department_grade_grid,
    department_portfolio,
    department_roster,
    department_size_ranking,
    staff_department_reconcile,
    well_paid_departments,
)
from tallyhouse.staff.hierarchy import management_chain, reassign_stranded_reports
from tallyhouse.staff.layouts import hiring_cohorts, salary_range_lookup
from tallyhouse.staff.maintenance import (
    archive_inactive_employees,
    budgets_from_salaries,
    delete_unused_departments,
    department_raises_returning,
    extend_project_deadlines,
    purge_ended_projects,
    raise_by_department_budget,
    staff_maintenance_run,
)
from tallyhouse.staff.normalization import (
    dependency_violations,
    discover_dependencies,
    lossless_join_check,
    natural_join_assignments,
    normalize_assignments,
    redundancy_report,
    stale_sheet_copies,
)
from tallyhouse.staff.reports import (
    cross_department_work,
    department_top_earner,
    employee_assignment_flags,
    employee_directory,
    employee_lists,
    payroll_totals,
    project_hours,
    project_labels,
    salary_rank_with_hours,
)
from tallyhouse.staff.views import (
    dept_dashboard,
    dept_statistics,
    dept_summary_refresh,
    employee_details,
    high_budget_projects,
    project_overview,
    project_stats_refresh,
    restricted_views,
    top_performers,
)

__all__ = [
    "archive_inactive_employees",
    "budgets_from_salaries",
    "building_staff",
    "cross_department_work",
    "database_backup",
    "delete_unused_departments",
    "department_grade_grid",
    "department_portfolio",
    "department_raises_returning",
    "department_roster",
    "department_size_ranking",
    "department_top_earner",
    "dependency_violations",
    "dept_dashboard",
    "dept_statistics",
    "dept_summary_refresh",
    "discover_dependencies",
    "employee_assignment_flags",
    "employee_details",
    "employee_directory",
    "employee_lists",
    "extend_project_deadlines",
    "high_budget_projects",
    "hiring_cohorts",
    "lossless_join_check",
    "management_chain",
    "natural_join_assignments",
    "normalize_assignments",
    "payroll_totals",
    "project_hours",
    "project_labels",
    "project_overview",
    "project_stats_refresh",
    "purge_ended_projects",
    "raise_by_department_budget",
    "reassign_stranded_reports",
    "redundancy_report",
    "restricted_views",
    "salary_range_lookup",
    "salary_rank_with_hours",
    "schema_migration",
    "staff_department_reconcile",
    "staff_maintenance_run",
    "stale_sheet_copies",
    "top_performers",
    "truncate_reload_projects",
    "well_paid_departments",
]
