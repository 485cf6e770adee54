-- Gaps of more than 21 days between consecutive loan repayment dates.
WITH p AS (SELECT company_no, employee_no, check_date, sum(ded_amount) AS amount FROM deductions
           WHERE company_no IN (1, 30) AND ded_no IN (410, 411) GROUP BY company_no, employee_no, check_date
           HAVING sum(ded_amount) > 0),
g AS (SELECT *, lag(check_date) OVER (PARTITION BY company_no, employee_no ORDER BY check_date) AS gap_start FROM p)
SELECT company_no, employee_no, gap_start, check_date AS gap_end, CAST(check_date - gap_start AS INTEGER) AS days,
  CAST(amount AS DECIMAL(20,2)) AS amount_after
FROM g WHERE check_date - gap_start > 21
