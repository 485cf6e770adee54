-- Plan deductions on dates where the same company and employee has no pay history line.
SELECT company_no, employee_no, check_date, ded_no, count(*) AS lines, CAST(sum(ded_amount) AS DECIMAL(20,2)) AS amount
FROM deductions d
WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
  AND NOT EXISTS (SELECT 1 FROM pay_history h WHERE h.company_no = d.company_no AND h.employee_no = d.employee_no
                  AND h.check_date = d.check_date)
GROUP BY company_no, employee_no, check_date, ded_no
