-- Master records sharing a company-and-employee key or a trimmed SSN with another record.
WITH g AS (
  SELECT 'same_employee_key' AS issue, list_sort(list(DISTINCT master_id)) AS ids, list_sort(list(DISTINCT company_no)) AS companies
  FROM employee_master GROUP BY company_no, employee_no HAVING count(DISTINCT master_id) > 1
  UNION ALL
  SELECT 'same_ssn', list_sort(list(DISTINCT master_id)), list_sort(list(DISTINCT company_no))
  FROM employee_master WHERE trim(ssn) IS NOT NULL AND trim(ssn) <> '' GROUP BY trim(ssn) HAVING count(DISTINCT master_id) > 1)
SELECT id AS master_id, issue, list_filter(ids, lambda x: x <> id) AS others, companies
FROM g, unnest(ids) AS u(id)
