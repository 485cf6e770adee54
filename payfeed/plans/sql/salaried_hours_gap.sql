-- Flat YTD hours credited to salaried plan masters against the hours paid.
WITH p AS (SELECT company_no, employee_no, sum(reg_hours + ovt_hours + oth_hours) AS paid FROM pay_history
           WHERE check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14' GROUP BY company_no, employee_no)
SELECT m.master_id, m.company_no, m.employee_no, m.hire_date, m.term_date,
  CAST(32 * 40 AS DECIMAL(18,2)) AS credited_hours, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid_hours,
  CAST(32 * 40 - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS gap
FROM employee_master m LEFT JOIN p ON p.company_no = m.company_no AND p.employee_no = m.employee_no
WHERE m.company_no IN (1, 30) AND m.pay_type = 'S'
