-- The as-written weekly feed for run 2021-08-18, a Wednesday (window 2021-08-12..16), from the join formulas:
-- h history lines and H hours per master and date, n[c]/D[c] in-scope deduction lines of any company.
WITH m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-16'
  GROUP BY company_no, employee_no, check_date),
d AS (
  SELECT employee_no, check_date,
    count(*) FILTER (WHERE ded_no = 401) AS n401, count(*) FILTER (WHERE ded_no = 402) AS n402,
    count(*) FILTER (WHERE ded_no = 410) AS n410, count(*) FILTER (WHERE ded_no = 411) AS n411,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-16'
  GROUP BY employee_no, check_date),
x AS (
  SELECT m.master_id, h.check_date, h.hl, h.hh, d.n401, d.n402, d.n410, d.n411, d.dc, d.dl,
    d.n401 + d.n402 + d.n410 + d.n411 AS nn
  FROM m JOIN h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN d ON d.employee_no = h.employee_no AND d.check_date = h.check_date),
y AS (SELECT master_id, sum(hh * nn) AS ytd FROM x GROUP BY master_id)
SELECT
  CASE WHEN m.employee_no > 0 THEN 'FEED1' END AS RecordType,
  CASE WHEN m.employee_no > 0 THEN 100001 END AS EmployerID,
  CASE WHEN m.employee_no > 0 THEN 7 END AS PayrollCycle,
  CAST(strftime(x.check_date, '%Y%m%d') AS INTEGER) AS Period,
  CASE WHEN regexp_full_match(trim(m.ssn), '[0-9]+') THEN TRY_CAST(trim(m.ssn) AS INTEGER) END AS SSN,
  CASE m.company_no WHEN 1 THEN 1 WHEN 30 THEN 2 END AS LocationCode,
  trim(m.last_name) AS LastName,
  trim(m.first_name) AS FirstName,
  left(trim(m.middle_name), 1) AS MI,
  trim(m.addr1) AS Addr1,
  trim(m.addr2) AS Addr2,
  trim(m.city) AS City,
  m.state_code AS State,
  trim(m.zip_code) AS Zip,
  CAST(NULL AS VARCHAR) AS Zip2,
  CASE m.status_code WHEN 'I' THEN 'T' WHEN 'A' THEN 'A' END AS EmployeeStatusCode,
  CAST(strftime(m.birth_date, '%Y%m%d') AS INTEGER) AS BirthDate,
  CAST(strftime(m.hire_date, '%Y%m%d') AS INTEGER) AS HireDate,
  CAST(strftime(m.term_date, '%Y%m%d') AS INTEGER) AS TermDate,
  CAST(strftime(m.adj_hire_date, '%Y%m%d') AS INTEGER) AS AdjHireDate,
  CAST(CASE WHEN m.pay_type = 'S' THEN 32 * 40 ELSE y.ytd END AS DECIMAL(18,2)) AS YTDHours,
  CAST(NULLIF(greatest(CASE WHEN x.n401 > 0 THEN x.n401 * x.hh END, CASE WHEN x.n402 > 0 THEN x.n402 * x.hh END, CASE WHEN x.n410 > 0 THEN x.n410 * x.hh END, CASE WHEN x.n411 > 0 THEN x.n411 * x.hh END), 0) AS DECIMAL(18,2)) AS PeriodHours,
  CAST(NULL AS VARCHAR) AS AnnHours,
  'A' AS SourceCode1,
  CAST(x.hl * x.dc AS DECIMAL(18,2)) AS ContAmount1,
  CAST(NULL AS VARCHAR) AS SourceCode2,
  CAST(NULL AS VARCHAR) AS ContAmount2,
  CAST(NULL AS VARCHAR) AS SourceCode3,
  CAST(NULL AS VARCHAR) AS ContAmount3,
  CAST(NULL AS VARCHAR) AS SourceCode4,
  CAST(NULL AS VARCHAR) AS ContAmount4,
  CAST(NULL AS VARCHAR) AS SourceCode5,
  CAST(NULL AS VARCHAR) AS ContAmount5,
  CAST(NULL AS VARCHAR) AS SourceCode6,
  CAST(NULL AS VARCHAR) AS ContAmount6,
  CAST(NULL AS VARCHAR) AS LoanNumber1,
  CAST(x.hl * x.dl AS DECIMAL(18,2)) AS LoanPmt1,
  CAST(NULL AS VARCHAR) AS LoanNumber2,
  CAST(NULL AS VARCHAR) AS LoanPmt2,
  CAST(NULL AS VARCHAR) AS LoanNumber3,
  CAST(NULL AS VARCHAR) AS LoanPmt3,
  CAST(NULL AS VARCHAR) AS LoanNumber4,
  CAST(NULL AS VARCHAR) AS LoanPmt4,
  CAST(NULL AS VARCHAR) AS LoanNumber5,
  CAST(NULL AS VARCHAR) AS LoanPmt5,
  CAST(NULL AS VARCHAR) AS LoanNumber6,
  CAST(NULL AS VARCHAR) AS LoanPmt6,
  CAST(NULL AS VARCHAR) AS Reserved,
  CASE WHEN m.dept_no = 47 THEN 'N' WHEN right(trim(left(m.empl_type, 4)), 1) = 'P' THEN 'N' ELSE 'Y' END AS EmpEligibility,
  m.employee_no AS EmployeeNo
FROM x JOIN m ON m.master_id = x.master_id JOIN y ON y.master_id = x.master_id
WHERE x.check_date BETWEEN DATE '2021-08-12' AND DATE '2021-08-16'
