-- Connected components of master rows linked by equal company-and-employee keys or equal trimmed SSNs.
WITH RECURSIVE links AS (
  SELECT a.master_id AS src, b.master_id AS dst FROM employee_master a JOIN employee_master b
    ON (a.company_no = b.company_no AND a.employee_no = b.employee_no)
    OR (trim(a.ssn) = trim(b.ssn) AND trim(a.ssn) IS NOT NULL AND trim(a.ssn) <> '')),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
c AS (SELECT src AS master_id, min(dst) AS cluster_id FROM reach GROUP BY src),
s AS (SELECT c.cluster_id, count(*) AS cluster_size, list_sort(list(DISTINCT m.company_no)) AS companies
      FROM c JOIN employee_master m USING (master_id) GROUP BY c.cluster_id)
SELECT c.master_id, c.cluster_id, s.cluster_size, s.companies FROM c JOIN s USING (cluster_id)
