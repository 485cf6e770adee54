-- Checks, hours and deductions by code per plan employee and calendar year.
WITH k AS (SELECT company_no, employee_no, year(check_date) AS year FROM pay_history WHERE company_no IN (1, 30)
           UNION SELECT company_no, employee_no, year(check_date) FROM deductions WHERE company_no IN (1, 30)),
h AS (SELECT company_no, employee_no, year(check_date) AS year, count(DISTINCT check_date) AS checks,
        coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours FROM pay_history WHERE company_no IN (1, 30) GROUP BY 1, 2, 3),
d AS (SELECT company_no, employee_no, year(check_date) AS year,
        coalesce(sum(ded_amount) FILTER (WHERE ded_no = 401), 0) AS c401,
        coalesce(sum(ded_amount) FILTER (WHERE ded_no = 402), 0) AS c402,
        coalesce(sum(ded_amount) FILTER (WHERE ded_no = 403), 0) AS c403,
        coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS loans,
        coalesce(sum(ded_amount) FILTER (WHERE ded_no NOT IN (401, 402, 403, 410, 411)), 0) AS other
      FROM deductions WHERE company_no IN (1, 30) GROUP BY 1, 2, 3)
SELECT k.company_no, k.employee_no, CAST(k.year AS INTEGER) AS year, coalesce(h.checks, 0) AS checks,
  CAST(coalesce(h.hours, 0) AS DECIMAL(20,2)) AS hours,
  CAST(coalesce(d.c401, 0) AS DECIMAL(20,2)) AS c401, CAST(coalesce(d.c402, 0) AS DECIMAL(20,2)) AS c402,
  CAST(coalesce(d.c403, 0) AS DECIMAL(20,2)) AS c403, CAST(coalesce(d.loans, 0) AS DECIMAL(20,2)) AS loans,
  CAST(coalesce(d.other, 0) AS DECIMAL(20,2)) AS other
FROM k LEFT JOIN h USING (company_no, employee_no, year) LEFT JOIN d USING (company_no, employee_no, year)
