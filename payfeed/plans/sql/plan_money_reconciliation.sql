-- Plan deductions per company, month and outcome: sent by a weekly run, or the first reason why not.
WITH l AS (
  SELECT *, CASE WHEN isodow(check_date) BETWEEN 2 AND 6
      AND year(check_date + CAST(8 - isodow(check_date) AS INTEGER)) = year(check_date)
    THEN check_date + CAST(8 - isodow(check_date) AS INTEGER) END AS run_date
  FROM deductions WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)),
o AS (
  SELECT *, CASE
      WHEN NOT EXISTS (SELECT 1 FROM employee_master m WHERE m.company_no = l.company_no AND m.employee_no = l.employee_no) THEN 'no_master'
      WHEN run_date IS NULL THEN 'no_run'
      WHEN epoch(entered_at) >= (run_date - DATE '1970-01-01') * 86400 THEN 'late'
      WHEN NOT EXISTS (SELECT 1 FROM pay_history h WHERE h.company_no = l.company_no AND h.employee_no = l.employee_no
        AND h.check_date = l.check_date AND epoch(h.entered_at) < (l.run_date - DATE '1970-01-01') * 86400) THEN 'no_hours'
      ELSE 'sent' END AS outcome
  FROM l)
SELECT company_no, CAST(date_trunc('month', check_date) AS DATE) AS month, outcome, count(*) AS lines,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS DECIMAL(20,2)) AS contributions,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS DECIMAL(20,2)) AS loans
FROM o GROUP BY ALL
