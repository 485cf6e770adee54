-- Hours per company, department and month; department from the smallest master_id of the key.
WITH g AS (
  SELECT h.company_no, md.dept_no, CAST(date_trunc('month', h.check_date) AS DATE) AS month,
    count(DISTINCT h.employee_no) AS employees,
    coalesce(sum(h.reg_hours), 0) AS reg, coalesce(sum(h.ovt_hours), 0) AS ovt, coalesce(sum(h.oth_hours), 0) AS oth
  FROM pay_history h JOIN (SELECT company_no, employee_no, arg_min(dept_no, master_id) AS dept_no FROM employee_master GROUP BY company_no, employee_no) md ON md.company_no = h.company_no AND md.employee_no = h.employee_no
  GROUP BY 1, 2, 3)
SELECT company_no, dept_no, month, employees, CAST(reg AS DECIMAL(20,2)) AS reg, CAST(ovt AS DECIMAL(20,2)) AS ovt,
  CAST(oth AS DECIMAL(20,2)) AS oth,
  CASE WHEN reg + ovt + oth <> 0 THEN CAST(ovt AS DOUBLE) / CAST(reg + ovt + oth AS DOUBLE) END AS overtime_share
FROM g
