FROM departments ANTI JOIN employees USING (dept_id)
