WITH original AS (SELECT DISTINCT * EXCLUDE (assignment_id) FROM assignments),
rejoined AS (
    SELECT worked.*, emp_name, emp_department, project_name, supervisor.*
    FROM (SELECT DISTINCT emp_id, project_id, job_role, hours_worked, assignment_date FROM original) worked
    JOIN (SELECT DISTINCT emp_id, emp_name, emp_department FROM original) person
        ON person.emp_id IS NOT DISTINCT FROM worked.emp_id
    JOIN (SELECT DISTINCT project_id, project_name, supervisor_id FROM original) project
        ON project.project_id IS NOT DISTINCT FROM worked.project_id
    JOIN (SELECT DISTINCT supervisor_id, supervisor_name, supervisor_dept FROM original) supervisor
        ON supervisor.supervisor_id IS NOT DISTINCT FROM project.supervisor_id
),
counted AS (
    SELECT (SELECT count(*) FROM original) AS original_rows, (SELECT count(*) FROM rejoined) AS rejoined_rows,
        (SELECT count(*) FROM (FROM original EXCEPT FROM rejoined)) AS lost_rows,
        (SELECT count(*) FROM (FROM rejoined EXCEPT FROM original)) AS invented_rows
)
SELECT *, lost_rows + invented_rows = 0 AS is_lossless FROM counted
