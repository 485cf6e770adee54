-- Hours per company, employee and check date, with lines lost to a NULL bucket.
SELECT company_no, employee_no, check_date, count(*) AS lines,
  count(*) FILTER (WHERE (reg_hours + ovt_hours + oth_hours) IS NULL) AS null_lines,
  CAST(coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS DECIMAL(18,2)) AS total_hours
FROM pay_history GROUP BY company_no, employee_no, check_date
