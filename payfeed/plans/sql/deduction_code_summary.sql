-- Volumes, NULLs, reversals and catalogue membership per company and code.
SELECT d.company_no, d.ded_no, count(*) AS lines, count(*) FILTER (WHERE d.ded_amount IS NULL) AS null_amount_lines,
  count(*) FILTER (WHERE d.ded_amount < 0) AS negative_lines, CAST(coalesce(sum(d.ded_amount), 0) AS DECIMAL(20,2)) AS amount,
  any_value(c.category) AS category, bool_or(c.ded_no IS NOT NULL) AS in_catalogue, d.ded_no IN (401, 402, 410, 411) AS in_feed
FROM deductions d LEFT JOIN deduction_codes c ON c.ded_no = d.ded_no
GROUP BY d.company_no, d.ded_no
