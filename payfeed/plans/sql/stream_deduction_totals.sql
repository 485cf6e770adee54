-- Deduction totals per company, employee, check date and code over every line.
SELECT company_no, employee_no, check_date, ded_no, count(*) AS lines, CAST(sum(ded_amount) AS DECIMAL(20,2)) AS amount,
  max(entered_at) AS last_entered
FROM deductions GROUP BY company_no, employee_no, check_date, ded_no
