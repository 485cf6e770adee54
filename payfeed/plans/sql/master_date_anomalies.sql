-- Master records whose dates or status contradict each other, one row per rule that fires.
SELECT master_id, rule, company_no, employee_no, birth_date, hire_date, term_date, adj_hire_date FROM (
  SELECT *, 'missing_hire_date' AS rule FROM employee_master WHERE hire_date IS NULL
  UNION ALL SELECT *, 'term_before_hire' FROM employee_master WHERE term_date < hire_date
  UNION ALL SELECT *, 'birth_after_hire' FROM employee_master WHERE birth_date >= hire_date
  UNION ALL SELECT *, 'active_with_term_date' FROM employee_master WHERE status_code = 'A' AND term_date IS NOT NULL
  UNION ALL SELECT *, 'inactive_without_term_date' FROM employee_master WHERE status_code = 'I' AND term_date IS NULL)
