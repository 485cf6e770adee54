-- Lines occurring more than once with every column equal.
SELECT 'pay_history' AS source, company_no, employee_no, check_date, reg_hours, ovt_hours, oth_hours,
  NULL::INTEGER AS ded_no, NULL::DECIMAL(10,2) AS ded_amount, entered_at, count(*) AS copies
FROM pay_history GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'deductions', company_no, employee_no, check_date, NULL, NULL, NULL, ded_no, ded_amount, entered_at, count(*)
FROM deductions GROUP BY ALL HAVING count(*) >= 2
