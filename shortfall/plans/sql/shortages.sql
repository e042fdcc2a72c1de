SELECT * FROM distinct_reports WHERE report_type = 'shortage'
