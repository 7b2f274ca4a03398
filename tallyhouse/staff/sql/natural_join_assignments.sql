SELECT project_id, project_name, * EXCLUDE (project_id, project_name)
FROM (FROM (SELECT DISTINCT * FROM assignments) NATURAL JOIN projects)
