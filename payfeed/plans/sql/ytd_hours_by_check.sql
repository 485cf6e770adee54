-- Running calendar-year hours per plan employee at every check date.
WITH c AS (
  SELECT company_no, employee_no, check_date, sum(coalesce((reg_hours + ovt_hours + oth_hours), 0)) AS check_hours
  FROM pay_history WHERE company_no IN (1, 30) GROUP BY company_no, employee_no, check_date)
SELECT company_no, employee_no, check_date, CAST(check_hours AS DECIMAL(18,2)) AS check_hours,
  CAST(sum(check_hours) OVER (PARTITION BY company_no, employee_no, year(check_date) ORDER BY check_date)
       AS DECIMAL(20,2)) AS ytd_hours
FROM c
