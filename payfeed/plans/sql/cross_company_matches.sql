-- Other companies' plan deductions attached to a plan master through a shared employee number.
WITH m AS (SELECT master_id, company_no, employee_no, trim(ssn) AS ssn FROM employee_master WHERE company_no IN (1, 30)),
p AS (SELECT DISTINCT company_no, employee_no, check_date FROM pay_history),
f AS (SELECT m.master_id, m.ssn, m.employee_no, p.check_date, d.company_no AS ded_company_no, count(*) AS lines,
        sum(d.ded_amount) AS amount
      FROM m JOIN p ON p.company_no = m.company_no AND p.employee_no = m.employee_no
      JOIN deductions d ON d.employee_no = m.employee_no AND d.check_date = p.check_date AND d.company_no <> m.company_no
        AND d.ded_no IN (401, 402, 410, 411)
      GROUP BY 1, 2, 3, 4, 5)
SELECT master_id, check_date, ded_company_no, lines, CAST(amount AS DECIMAL(20,2)) AS amount,
  EXISTS (SELECT 1 FROM employee_master o WHERE o.company_no = f.ded_company_no AND o.employee_no = f.employee_no
          AND trim(o.ssn) = f.ssn) AS same_ssn
FROM f
