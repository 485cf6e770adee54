-- Deductions of codes 401, 402 per company, employee, check date and code in the window.
SELECT company_no, employee_no, check_date, ded_no, CAST(sum(ded_amount) AS DECIMAL(20,2)) AS amount, count(*) AS lines
FROM deductions
WHERE company_no IN (1, 30) AND ded_no IN (401, 402) AND check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
GROUP BY company_no, employee_no, check_date, ded_no
