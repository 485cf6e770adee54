-- Each change in a plan employee's per-check contribution amount for a code.
WITH c AS (SELECT company_no, employee_no, ded_no, check_date, sum(ded_amount) AS amount FROM deductions
           WHERE company_no IN (1, 30) AND ded_no IN (401, 402) GROUP BY company_no, employee_no, ded_no, check_date
           HAVING sum(ded_amount) IS NOT NULL AND sum(ded_amount) <> 0),
p AS (SELECT *, lag(check_date) OVER w AS prev_date, lag(amount) OVER w AS prev_amount FROM c
      WINDOW w AS (PARTITION BY company_no, employee_no, ded_no ORDER BY check_date))
SELECT company_no, employee_no, ded_no, check_date, CAST(amount AS DECIMAL(20,2)) AS amount, prev_date,
  CAST(prev_amount AS DECIMAL(20,2)) AS prev_amount, CAST(amount - prev_amount AS DECIMAL(20,2)) AS change
FROM p WHERE prev_amount IS NOT NULL AND amount <> prev_amount
