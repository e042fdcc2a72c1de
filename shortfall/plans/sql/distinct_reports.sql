-- The stored reports as typed rows, once each.
SELECT DISTINCT * FROM report_rows
