FROM projects WHERE end_date < date '2023-01-01'
