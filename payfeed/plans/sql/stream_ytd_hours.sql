-- Calendar-year hours per company and employee over every pay history line.
SELECT company_no, employee_no, CAST(year(check_date) AS INTEGER) AS year,
  CAST(coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS DECIMAL(20,2)) AS hours, count(*) AS lines,
  count(*) FILTER (WHERE (reg_hours + ovt_hours + oth_hours) IS NULL) AS null_lines
FROM pay_history GROUP BY company_no, employee_no, year(check_date)
