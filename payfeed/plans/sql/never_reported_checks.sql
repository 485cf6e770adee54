-- Check dates no Monday run reports: Sunday/Monday checks and year-boundary checks.
WITH h AS (SELECT company_no, check_date, count(*) AS history_lines, count(DISTINCT employee_no) AS employees,
             CAST(sum(reg_hours + ovt_hours + oth_hours) AS DECIMAL(18,2)) AS hours
           FROM pay_history WHERE company_no IN (1, 30)
             AND (dayofweek(check_date) IN (0, 1) OR year(check_date + CAST(8 - isodow(check_date) AS INTEGER)) <> year(check_date))
           GROUP BY 1, 2),
d AS (SELECT company_no, check_date, sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)) AS c,
        sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)) AS l FROM deductions WHERE company_no IN (1, 30) GROUP BY 1, 2)
SELECT h.company_no, h.check_date,
  CASE WHEN dayofweek(h.check_date) IN (0, 1) THEN 'sunday_or_monday' ELSE 'year_boundary' END AS reason,
  strftime(h.check_date, '%A') AS weekday, h.history_lines, h.employees, h.hours,
  CAST(coalesce(d.c, 0) AS DECIMAL(20,2)) AS cont_amount, CAST(coalesce(d.l, 0) AS DECIMAL(20,2)) AS loan_pmt
FROM h LEFT JOIN d USING (company_no, check_date)
