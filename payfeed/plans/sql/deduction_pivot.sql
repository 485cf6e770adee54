-- Contribution and loan amounts side by side per check in the window.
SELECT company_no, employee_no, check_date,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS DECIMAL(20,2)) AS cont_amount,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS DECIMAL(20,2)) AS loan_pmt
FROM deductions
WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
GROUP BY company_no, employee_no, check_date
