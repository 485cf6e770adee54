-- Share of eligible paid plan masters with a positive contribution, per 2021 run week and company.
WITH runs AS (SELECT CAST(r AS DATE) AS run_date FROM generate_series(TIMESTAMP '2021-01-04', TIMESTAMP '2021-12-27', INTERVAL 7 DAY) g(r)),
e AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)
        AND (CASE WHEN dept_no = 47 THEN 'N' WHEN right(trim(left(empl_type, 4)), 1) = 'P' THEN 'N' ELSE 'Y' END) = 'Y'),
paid AS (SELECT DISTINCT r.run_date, h.company_no, h.employee_no FROM runs r JOIN pay_history h
           ON h.check_date BETWEEN r.run_date - 6 AND r.run_date - 2),
cont AS (SELECT r.run_date, d.company_no, d.employee_no, sum(d.ded_amount) AS amount FROM runs r JOIN deductions d
           ON d.check_date BETWEEN r.run_date - 6 AND r.run_date - 2 AND d.ded_no IN (401, 402) GROUP BY 1, 2, 3)
SELECT p.run_date, e.company_no, count(*) AS eligible, count(*) FILTER (WHERE c.amount > 0) AS participants,
  count(*) FILTER (WHERE c.amount > 0) / count(*) AS rate
FROM e JOIN paid p ON p.company_no = e.company_no AND p.employee_no = e.employee_no
LEFT JOIN cont c ON c.run_date = p.run_date AND c.company_no = e.company_no AND c.employee_no = e.employee_no
GROUP BY 1, 2
