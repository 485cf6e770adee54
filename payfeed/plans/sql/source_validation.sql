-- Offending row counts per extract and rule (0 when no row breaks it).
WITH k AS (SELECT company_no, employee_no, count(*) AS n FROM employee_master GROUP BY 1, 2),
r(table_name, rule) AS (VALUES ('employee_master', 'bad_ssn'), ('employee_master', 'duplicate_employee'),
  ('pay_history', 'null_hours'), ('pay_history', 'no_master'), ('deductions', 'null_amount'),
  ('deductions', 'unknown_code'), ('deductions', 'no_master')),
c AS (
  SELECT 'employee_master' AS table_name, 'bad_ssn' AS rule, count(*) AS n FROM employee_master
    WHERE ssn IS NULL OR NOT regexp_full_match(trim(ssn), '[0-9]{9}')
  UNION ALL SELECT 'employee_master', 'duplicate_employee', count(*) FROM employee_master m JOIN k USING (company_no, employee_no) WHERE k.n > 1
  UNION ALL SELECT 'pay_history', 'null_hours', count(*) FROM pay_history WHERE (reg_hours + ovt_hours + oth_hours) IS NULL
  UNION ALL SELECT 'pay_history', 'no_master', count(*) FROM pay_history h
    WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.company_no = h.company_no AND k.employee_no = h.employee_no)
  UNION ALL SELECT 'deductions', 'null_amount', count(*) FROM deductions WHERE ded_amount IS NULL
  UNION ALL SELECT 'deductions', 'unknown_code', count(*) FROM deductions d
    WHERE NOT EXISTS (SELECT 1 FROM deduction_codes c WHERE c.ded_no = d.ded_no)
  UNION ALL SELECT 'deductions', 'no_master', count(*) FROM deductions d
    WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.company_no = d.company_no AND k.employee_no = d.employee_no))
SELECT r.table_name, r.rule, coalesce(c.n, 0) AS bad_rows FROM r LEFT JOIN c USING (table_name, rule)
