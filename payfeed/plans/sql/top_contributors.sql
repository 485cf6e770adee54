-- The 10 largest 2021 contributors of each plan company.
WITH t AS (SELECT company_no, employee_no, sum(ded_amount) AS total FROM deductions
           WHERE company_no IN (1, 30) AND ded_no IN (401, 402) AND year(check_date) = 2021
           GROUP BY company_no, employee_no),
r AS (SELECT *, row_number() OVER (PARTITION BY company_no ORDER BY total DESC NULLS LAST, employee_no) AS rank FROM t)
SELECT company_no, CAST(rank AS INTEGER) AS rank, employee_no, CAST(total AS DECIMAL(20,2)) AS total FROM r WHERE rank <= 10
