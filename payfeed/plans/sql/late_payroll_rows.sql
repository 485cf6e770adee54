-- Plan lines posted on or after 00:00 UTC of the Monday run that should have reported them.
WITH l AS (
  SELECT 'pay_history' AS source, company_no, employee_no, check_date, NULL::INTEGER AS ded_no,
    NULL::DECIMAL(10,2) AS ded_amount, CAST((reg_hours + ovt_hours + oth_hours) AS DECIMAL(11,2)) AS hours, entered_at
  FROM pay_history WHERE company_no IN (1, 30)
  UNION ALL
  SELECT 'deductions', company_no, employee_no, check_date, ded_no, ded_amount, NULL::DECIMAL(11,2), entered_at
  FROM deductions WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411))
SELECT source, company_no, employee_no, check_date, ded_no, ded_amount, hours, entered_at, (check_date + CAST(8 - isodow(check_date) AS INTEGER)) AS run_date,
  CAST(floor(epoch(entered_at) / 86400) - ((check_date + CAST(8 - isodow(check_date) AS INTEGER)) - DATE '1970-01-01') AS INTEGER) AS days_late
FROM l WHERE (isodow(check_date) BETWEEN 2 AND 6 AND year((check_date + CAST(8 - isodow(check_date) AS INTEGER))) = year(check_date)) AND epoch(entered_at) >= ((check_date + CAST(8 - isodow(check_date) AS INTEGER)) - DATE '1970-01-01') * 86400
