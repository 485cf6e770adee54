-- First 2021 Monday run at which an employee's trailing-year hours reach 1000.
WITH runs AS (SELECT CAST(r AS DATE) AS run_date FROM generate_series(TIMESTAMP '2021-01-04', TIMESTAMP '2021-12-27', INTERVAL 7 DAY) g(r)),
t AS (SELECT r.run_date, h.company_no, h.employee_no, sum(reg_hours + ovt_hours + oth_hours) AS hours
      FROM runs r JOIN pay_history h ON h.check_date BETWEEN r.run_date - 2 - 365 AND r.run_date - 2
      WHERE h.company_no IN (1, 30) GROUP BY 1, 2, 3),
c AS (SELECT company_no, employee_no, min(run_date) AS crossed_run FROM t WHERE hours >= 1000 GROUP BY 1, 2)
SELECT c.company_no, c.employee_no, c.crossed_run, CAST(a.hours AS DECIMAL(18,2)) AS hours, CAST(p.hours AS DECIMAL(18,2)) AS prior_hours
FROM c JOIN t a ON a.company_no = c.company_no AND a.employee_no = c.employee_no AND a.run_date = c.crossed_run
LEFT JOIN t p ON p.company_no = c.company_no AND p.employee_no = c.employee_no AND p.run_date = c.crossed_run - 7
