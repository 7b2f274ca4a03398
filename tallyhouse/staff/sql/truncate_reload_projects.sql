WITH counted AS (
    SELECT project_id AS source_project_id, project_name, max(project_id) OVER () AS highest,
        row_number() OVER (ORDER BY start_date NULLS LAST, project_id) AS place
    FROM projects
)
SELECT unnest(['restart', 'continue']) AS mode, source_project_id,
    unnest([place, highest + place]) AS project_id, project_name
FROM counted
