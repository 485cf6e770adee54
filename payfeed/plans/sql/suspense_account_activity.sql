-- Activity on employee numbers zero or below, per company, employee and check date.
WITH l AS (
  SELECT company_no, employee_no, check_date, 1 AS h, 0 AS d, (reg_hours + ovt_hours + oth_hours) AS hours, NULL::INTEGER AS ded_no,
    NULL::DECIMAL(10,2) AS ded_amount, entered_at FROM pay_history WHERE employee_no <= 0
  UNION ALL
  SELECT company_no, employee_no, check_date, 0, 1, NULL, ded_no, ded_amount, entered_at FROM deductions WHERE employee_no <= 0)
SELECT company_no, employee_no, check_date, sum(h) AS history_lines, sum(d) AS deduction_lines,
  CAST(coalesce(sum(hours), 0) AS DECIMAL(18,2)) AS hours,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS DECIMAL(20,2)) AS cont_amount,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS DECIMAL(20,2)) AS loan_pmt,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no NOT IN (401, 402, 410, 411)), 0) AS DECIMAL(20,2)) AS other_amount,
  count(*) FILTER (WHERE epoch(entered_at) > (check_date - DATE '1970-01-01') * 86400 + 168 * 3600) AS late_lines
FROM l GROUP BY company_no, employee_no, check_date
