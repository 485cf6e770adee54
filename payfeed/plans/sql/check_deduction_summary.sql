-- Every deduction of a check summed by catalogue category.
WITH l AS (SELECT d.*, coalesce(c.category, 'UNKNOWN') AS category FROM deductions d LEFT JOIN deduction_codes c ON c.ded_no = d.ded_no)
SELECT company_no, employee_no, check_date,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE category = 'CONTRIBUTION'), 0) AS DECIMAL(20,2)) AS contribution,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE category = 'LOAN'), 0) AS DECIMAL(20,2)) AS loan,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE category = 'BENEFIT'), 0) AS DECIMAL(20,2)) AS benefit,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE category = 'GARNISHMENT'), 0) AS DECIMAL(20,2)) AS garnishment,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE category = 'OTHER'), 0) AS DECIMAL(20,2)) AS other,
  CAST(coalesce(sum(ded_amount) FILTER (WHERE category = 'UNKNOWN'), 0) AS DECIMAL(20,2)) AS unknown,
  count(*) AS lines, count(*) FILTER (WHERE ded_amount IS NULL) AS null_lines
FROM l GROUP BY company_no, employee_no, check_date
