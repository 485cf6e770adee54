-- Trailing-year hours of every plan employee at every Monday run of 2021.
WITH runs AS (SELECT CAST(r AS DATE) AS run_date FROM generate_series(TIMESTAMP '2021-01-04', TIMESTAMP '2021-12-27', INTERVAL 7 DAY) g(r))
SELECT r.run_date, h.company_no, h.employee_no, CAST(sum(reg_hours + ovt_hours + oth_hours) AS DECIMAL(18,2)) AS hours
FROM runs r JOIN pay_history h ON h.check_date BETWEEN r.run_date - 2 - 365 AND r.run_date - 2
WHERE h.company_no IN (1, 30)
GROUP BY 1, 2, 3
