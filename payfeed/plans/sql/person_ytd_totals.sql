-- Hours and plan money per identity cluster and year; each line counts once.
WITH RECURSIVE links AS (
  SELECT a.master_id AS src, b.master_id AS dst FROM employee_master a JOIN employee_master b
    ON (a.company_no = b.company_no AND a.employee_no = b.employee_no)
    OR (trim(a.ssn) = trim(b.ssn) AND trim(a.ssn) IS NOT NULL AND trim(a.ssn) <> '')),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
c AS (SELECT src AS master_id, min(dst) AS cluster_id FROM reach GROUP BY src),
k AS (SELECT m.company_no, m.employee_no, min(c.cluster_id) AS cluster_id FROM employee_master m JOIN c USING (master_id)
      GROUP BY m.company_no, m.employee_no),
l AS (
  SELECT company_no, employee_no, year(check_date) AS year, (reg_hours + ovt_hours + oth_hours) AS hours, NULL::INTEGER AS ded_no,
    NULL::DECIMAL(10,2) AS ded_amount FROM pay_history
  UNION ALL
  SELECT company_no, employee_no, year(check_date), NULL, ded_no, ded_amount FROM deductions)
SELECT k.cluster_id, CAST(l.year AS INTEGER) AS year, CAST(coalesce(sum(l.hours), 0) AS DECIMAL(20,2)) AS hours,
  CAST(coalesce(sum(l.ded_amount) FILTER (WHERE l.ded_no IN (401, 402, 403)), 0) AS DECIMAL(20,2)) AS contributions,
  CAST(coalesce(sum(l.ded_amount) FILTER (WHERE l.ded_no IN (410, 411)), 0) AS DECIMAL(20,2)) AS loans
FROM l JOIN k USING (company_no, employee_no)
GROUP BY k.cluster_id, l.year
