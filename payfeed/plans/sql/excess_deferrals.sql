-- People whose 401 and 402 deferrals in a year exceed 19,500 over all their records, and when they did.
WITH RECURSIVE links AS (
  SELECT a.master_id AS src, b.master_id AS dst FROM employee_master a JOIN employee_master b
    ON (a.company_no = b.company_no AND a.employee_no = b.employee_no)
    OR (trim(a.ssn) = trim(b.ssn) AND trim(a.ssn) <> '')),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
c AS (SELECT src AS master_id, min(dst) AS cluster_id FROM reach GROUP BY src),
k AS (SELECT company_no, employee_no, min(cluster_id) AS cluster_id FROM employee_master JOIN c USING (master_id) GROUP BY ALL),
l AS (SELECT cluster_id, CAST(year(check_date) AS INTEGER) AS year, company_no, check_date, coalesce(ded_amount, 0) AS amount
  FROM deductions JOIN k USING (company_no, employee_no) WHERE ded_no IN (401, 402) AND employee_no > 0),
r AS (SELECT *, sum(amount) OVER (PARTITION BY cluster_id, year ORDER BY check_date) AS so_far FROM l)
SELECT cluster_id, year, CAST(sum(amount) AS DECIMAL(20,2)) AS deferrals, CAST(sum(amount) - 19500 AS DECIMAL(20,2)) AS excess,
  min(check_date) FILTER (WHERE so_far > 19500) AS reached_on, list_sort(list(DISTINCT company_no)) AS companies
FROM r GROUP BY cluster_id, year HAVING sum(amount) > 19500
