SELECT projects.project_name, sum(hours_worked) AS total_hours, count(DISTINCT emp_id) AS num_employees
FROM (SELECT DISTINCT * FROM assignments) JOIN projects USING (project_id)
GROUP BY ALL HAVING total_hours > 150
