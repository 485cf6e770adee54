-- Terminated plan masters with pay or plan deductions dated after the termination date.
WITH m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30) AND term_date IS NOT NULL),
h AS (SELECT m.master_id, count(*) AS n, max(h.check_date) AS last_date FROM m JOIN pay_history h
        ON h.company_no = m.company_no AND h.employee_no = m.employee_no AND h.check_date > m.term_date GROUP BY 1),
d AS (SELECT m.master_id, count(*) AS n, sum(d.ded_amount) AS amount, max(d.check_date) AS last_date FROM m JOIN deductions d
        ON d.company_no = m.company_no AND d.employee_no = m.employee_no AND d.check_date > m.term_date
        AND d.ded_no IN (401, 402, 410, 411) GROUP BY 1)
SELECT m.master_id, m.company_no, m.employee_no, m.term_date, coalesce(h.n, 0) AS history_lines,
  coalesce(d.n, 0) AS deduction_lines, CAST(coalesce(d.amount, 0) AS DECIMAL(20,2)) AS amount,
  greatest(h.last_date, d.last_date) AS last_date
FROM m LEFT JOIN h USING (master_id) LEFT JOIN d USING (master_id)
WHERE h.n IS NOT NULL OR d.n IS NOT NULL
