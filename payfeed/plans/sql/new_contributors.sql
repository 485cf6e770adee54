-- Plan masters whose first positive contribution date falls in the window.
WITH c AS (SELECT company_no, employee_no, check_date, sum(ded_amount) AS amount FROM deductions
           WHERE company_no IN (1, 30) AND ded_no IN (401, 402) GROUP BY 1, 2, 3 HAVING sum(ded_amount) > 0),
f AS (SELECT company_no, employee_no, min(check_date) AS first_date, arg_min(amount, check_date) AS first_amount
      FROM c GROUP BY 1, 2)
SELECT m.master_id, m.company_no, m.employee_no, f.first_date, CAST(f.first_amount AS DECIMAL(20,2)) AS first_amount, m.hire_date
FROM employee_master m JOIN f ON f.company_no = m.company_no AND f.employee_no = m.employee_no
WHERE m.company_no IN (1, 30) AND f.first_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
