-- Checks with a reversed deduction: gross, reversed and net per code.
SELECT company_no, employee_no, check_date, ded_no,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_amount > 0), 0) AS DECIMAL(20,2)) AS gross,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_amount < 0), 0) AS DECIMAL(20,2)) AS reversed,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_amount > 0), 0) + coalesce(sum(ded_amount) FILTER (WHERE ded_amount < 0), 0)
       AS DECIMAL(20,2)) AS net,
  count(*) AS lines, max(entered_at) AS last_entered
FROM deductions GROUP BY company_no, employee_no, check_date, ded_no
HAVING count(*) FILTER (WHERE ded_amount < 0) > 0
