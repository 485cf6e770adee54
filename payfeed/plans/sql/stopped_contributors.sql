-- Paid plan masters who contributed in the previous window but not in this one.
WITH c AS (SELECT company_no, employee_no,
             coalesce(sum(ded_amount) FILTER (WHERE check_date BETWEEN DATE '2021-08-10' - 7 AND DATE '2021-08-14' - 7), 0) AS prev_amount,
             coalesce(sum(ded_amount) FILTER (WHERE check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'), 0) AS amount
           FROM deductions WHERE company_no IN (1, 30) AND ded_no IN (401, 402) GROUP BY 1, 2),
h AS (SELECT company_no, employee_no, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours FROM pay_history
      WHERE check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14' GROUP BY 1, 2)
SELECT m.master_id, m.company_no, m.employee_no, CAST(c.prev_amount AS DECIMAL(20,2)) AS prev_amount,
  CAST(h.hours AS DECIMAL(18,2)) AS hours
FROM employee_master m JOIN c ON c.company_no = m.company_no AND c.employee_no = m.employee_no
JOIN h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
WHERE m.company_no IN (1, 30) AND c.prev_amount > 0 AND c.amount <= 0
