-- Active plan masters with no pay history in the 8 weeks ending 2021-08-14.
SELECT m.master_id, m.company_no, m.employee_no, m.hire_date,
  (SELECT max(h.check_date) FROM pay_history h WHERE h.company_no = m.company_no AND h.employee_no = m.employee_no
     AND h.check_date <= DATE '2021-08-14') AS last_check
FROM employee_master m
WHERE m.company_no IN (1, 30) AND m.status_code = 'A'
  AND NOT EXISTS (SELECT 1 FROM pay_history h WHERE h.company_no = m.company_no AND h.employee_no = m.employee_no
                  AND h.check_date BETWEEN DATE '2021-08-14' - 55 AND DATE '2021-08-14')
