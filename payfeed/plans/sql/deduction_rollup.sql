-- Deduction totals by year, company and category with subtotals and a grand total.
WITH l AS (SELECT year(d.check_date) AS year, d.company_no, coalesce(c.category, 'UNKNOWN') AS category, d.ded_amount
           FROM deductions d LEFT JOIN deduction_codes c ON c.ded_no = d.ded_no)
SELECT year, company_no, category,
  CAST(grouping(year) + grouping(company_no) + grouping(category) AS INTEGER) AS level,
  count(*) AS lines, CAST(coalesce(sum(ded_amount), 0) AS DECIMAL(28,2)) AS amount
FROM l GROUP BY ROLLUP (year, company_no, category)
