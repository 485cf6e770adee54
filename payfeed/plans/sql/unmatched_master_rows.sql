-- Pay history and deduction lines whose company and employee number match no master record.
WITH k AS (SELECT DISTINCT company_no, employee_no FROM employee_master)
SELECT 'pay_history' AS source, company_no, employee_no, count(*) AS lines, min(check_date) AS first_date,
  max(check_date) AS last_date, CAST(coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS DECIMAL(18,2)) AS hours, CAST(NULL AS DECIMAL(20,2)) AS amount
FROM pay_history h WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.company_no = h.company_no AND k.employee_no = h.employee_no)
GROUP BY company_no, employee_no
UNION ALL
SELECT 'deductions', company_no, employee_no, count(*), min(check_date), max(check_date), CAST(NULL AS DECIMAL(18,2)),
  CAST(coalesce(sum(ded_amount), 0) AS DECIMAL(20,2))
FROM deductions d WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.company_no = d.company_no AND k.employee_no = d.employee_no)
GROUP BY company_no, employee_no
