-- Hours per plan company and employee over DATE '2020-08-14'..DATE '2021-08-14' (run 2021-08-16).
SELECT company_no, employee_no, CAST(sum(reg_hours + ovt_hours + oth_hours) AS DECIMAL(18,2)) AS hours, count(*) AS lines
FROM pay_history
WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2020-08-14' AND DATE '2021-08-14'
GROUP BY company_no, employee_no
