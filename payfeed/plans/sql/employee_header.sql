-- The feed's per-employee header fields for plan-company master rows.
SELECT m.master_id,
  CASE WHEN m.employee_no > 0 THEN 'FEED1' END AS RecordType,
  CASE WHEN m.employee_no > 0 THEN 100001 END AS EmployerID,
  CASE WHEN m.employee_no > 0 THEN 7 END AS PayrollCycle,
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
  CASE m.status_code WHEN 'I' THEN 'T' WHEN 'A' THEN 'A' END AS EmployeeStatusCode,
  CAST(strftime(m.birth_date, '%Y%m%d') AS INTEGER) AS BirthDate,
  CAST(strftime(m.hire_date, '%Y%m%d') AS INTEGER) AS HireDate,
  CAST(strftime(m.term_date, '%Y%m%d') AS INTEGER) AS TermDate,
  CAST(strftime(m.adj_hire_date, '%Y%m%d') AS INTEGER) AS AdjHireDate,
  CASE WHEN m.dept_no = 47 THEN 'N' WHEN right(trim(left(m.empl_type, 4)), 1) = 'P' THEN 'N' ELSE 'Y' END AS EmpEligibility,
  m.employee_no AS EmployeeNo
FROM employee_master m
WHERE m.company_no IN (1, 30)
