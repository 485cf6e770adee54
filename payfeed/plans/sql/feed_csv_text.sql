-- The weekly feed file as text lines: the header, then one line per feed row.
WITH m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY company_no, employee_no, check_date),
d AS (
  SELECT employee_no, check_date,
    count(*) FILTER (WHERE ded_no = 401) AS n401, count(*) FILTER (WHERE ded_no = 402) AS n402,
    count(*) FILTER (WHERE ded_no = 410) AS n410, count(*) FILTER (WHERE ded_no = 411) AS n411,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY employee_no, check_date),
x AS (
  SELECT m.master_id, h.check_date, h.hl, h.hh, d.n401, d.n402, d.n410, d.n411, d.dc, d.dl,
    d.n401 + d.n402 + d.n410 + d.n411 AS nn
  FROM m JOIN h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN d ON d.employee_no = h.employee_no AND d.check_date = h.check_date),
y AS (SELECT master_id, sum(hh * nn) AS ytd FROM x GROUP BY master_id),
feed AS (SELECT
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
WHERE x.check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14')
SELECT true AS is_header, 'RecordType,EmployerID,PayrollCycle,Period,SSN,LocationCode,LastName,FirstName,MI,Addr1,Addr2,City,State,Zip,Zip2,EmployeeStatusCode,BirthDate,HireDate,TermDate,AdjHireDate,YTDHours,PeriodHours,AnnHours,SourceCode1,ContAmount1,SourceCode2,ContAmount2,SourceCode3,ContAmount3,SourceCode4,ContAmount4,SourceCode5,ContAmount5,SourceCode6,ContAmount6,LoanNumber1,LoanPmt1,LoanNumber2,LoanPmt2,LoanNumber3,LoanPmt3,LoanNumber4,LoanPmt4,LoanNumber5,LoanPmt5,LoanNumber6,LoanPmt6,Reserved,EmpEligibility,EmployeeNo' AS line
UNION ALL
SELECT false, coalesce(CASE WHEN regexp_matches(RecordType, '[,"\r\n]') THEN '"' || replace(RecordType, '"', '""') || '"' ELSE RecordType END, '') || ',' || coalesce(CAST(EmployerID AS VARCHAR), '') || ',' || coalesce(CAST(PayrollCycle AS VARCHAR), '') || ',' || coalesce(CAST(Period AS VARCHAR), '') || ',' || coalesce(CAST(SSN AS VARCHAR), '') || ',' || coalesce(CAST(LocationCode AS VARCHAR), '') || ',' || coalesce(CASE WHEN regexp_matches(LastName, '[,"\r\n]') THEN '"' || replace(LastName, '"', '""') || '"' ELSE LastName END, '') || ',' || coalesce(CASE WHEN regexp_matches(FirstName, '[,"\r\n]') THEN '"' || replace(FirstName, '"', '""') || '"' ELSE FirstName END, '') || ',' || coalesce(CASE WHEN regexp_matches(MI, '[,"\r\n]') THEN '"' || replace(MI, '"', '""') || '"' ELSE MI END, '') || ',' || coalesce(CASE WHEN regexp_matches(Addr1, '[,"\r\n]') THEN '"' || replace(Addr1, '"', '""') || '"' ELSE Addr1 END, '') || ',' || coalesce(CASE WHEN regexp_matches(Addr2, '[,"\r\n]') THEN '"' || replace(Addr2, '"', '""') || '"' ELSE Addr2 END, '') || ',' || coalesce(CASE WHEN regexp_matches(City, '[,"\r\n]') THEN '"' || replace(City, '"', '""') || '"' ELSE City END, '') || ',' || coalesce(CASE WHEN regexp_matches(State, '[,"\r\n]') THEN '"' || replace(State, '"', '""') || '"' ELSE State END, '') || ',' || coalesce(CASE WHEN regexp_matches(Zip, '[,"\r\n]') THEN '"' || replace(Zip, '"', '""') || '"' ELSE Zip END, '') || ',' || coalesce(CASE WHEN regexp_matches(Zip2, '[,"\r\n]') THEN '"' || replace(Zip2, '"', '""') || '"' ELSE Zip2 END, '') || ',' || coalesce(CASE WHEN regexp_matches(EmployeeStatusCode, '[,"\r\n]') THEN '"' || replace(EmployeeStatusCode, '"', '""') || '"' ELSE EmployeeStatusCode END, '') || ',' || coalesce(CAST(BirthDate AS VARCHAR), '') || ',' || coalesce(CAST(HireDate AS VARCHAR), '') || ',' || coalesce(CAST(TermDate AS VARCHAR), '') || ',' || coalesce(CAST(AdjHireDate AS VARCHAR), '') || ',' || coalesce(CAST(YTDHours AS VARCHAR), '') || ',' || coalesce(CAST(PeriodHours AS VARCHAR), '') || ',' || coalesce(CASE WHEN regexp_matches(AnnHours, '[,"\r\n]') THEN '"' || replace(AnnHours, '"', '""') || '"' ELSE AnnHours END, '') || ',' || coalesce(CASE WHEN regexp_matches(SourceCode1, '[,"\r\n]') THEN '"' || replace(SourceCode1, '"', '""') || '"' ELSE SourceCode1 END, '') || ',' || coalesce(CAST(ContAmount1 AS VARCHAR), '') || ',' || coalesce(CASE WHEN regexp_matches(SourceCode2, '[,"\r\n]') THEN '"' || replace(SourceCode2, '"', '""') || '"' ELSE SourceCode2 END, '') || ',' || coalesce(CASE WHEN regexp_matches(ContAmount2, '[,"\r\n]') THEN '"' || replace(ContAmount2, '"', '""') || '"' ELSE ContAmount2 END, '') || ',' || coalesce(CASE WHEN regexp_matches(SourceCode3, '[,"\r\n]') THEN '"' || replace(SourceCode3, '"', '""') || '"' ELSE SourceCode3 END, '') || ',' || coalesce(CASE WHEN regexp_matches(ContAmount3, '[,"\r\n]') THEN '"' || replace(ContAmount3, '"', '""') || '"' ELSE ContAmount3 END, '') || ',' || coalesce(CASE WHEN regexp_matches(SourceCode4, '[,"\r\n]') THEN '"' || replace(SourceCode4, '"', '""') || '"' ELSE SourceCode4 END, '') || ',' || coalesce(CASE WHEN regexp_matches(ContAmount4, '[,"\r\n]') THEN '"' || replace(ContAmount4, '"', '""') || '"' ELSE ContAmount4 END, '') || ',' || coalesce(CASE WHEN regexp_matches(SourceCode5, '[,"\r\n]') THEN '"' || replace(SourceCode5, '"', '""') || '"' ELSE SourceCode5 END, '') || ',' || coalesce(CASE WHEN regexp_matches(ContAmount5, '[,"\r\n]') THEN '"' || replace(ContAmount5, '"', '""') || '"' ELSE ContAmount5 END, '') || ',' || coalesce(CASE WHEN regexp_matches(SourceCode6, '[,"\r\n]') THEN '"' || replace(SourceCode6, '"', '""') || '"' ELSE SourceCode6 END, '') || ',' || coalesce(CASE WHEN regexp_matches(ContAmount6, '[,"\r\n]') THEN '"' || replace(ContAmount6, '"', '""') || '"' ELSE ContAmount6 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanNumber1, '[,"\r\n]') THEN '"' || replace(LoanNumber1, '"', '""') || '"' ELSE LoanNumber1 END, '') || ',' || coalesce(CAST(LoanPmt1 AS VARCHAR), '') || ',' || coalesce(CASE WHEN regexp_matches(LoanNumber2, '[,"\r\n]') THEN '"' || replace(LoanNumber2, '"', '""') || '"' ELSE LoanNumber2 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanPmt2, '[,"\r\n]') THEN '"' || replace(LoanPmt2, '"', '""') || '"' ELSE LoanPmt2 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanNumber3, '[,"\r\n]') THEN '"' || replace(LoanNumber3, '"', '""') || '"' ELSE LoanNumber3 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanPmt3, '[,"\r\n]') THEN '"' || replace(LoanPmt3, '"', '""') || '"' ELSE LoanPmt3 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanNumber4, '[,"\r\n]') THEN '"' || replace(LoanNumber4, '"', '""') || '"' ELSE LoanNumber4 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanPmt4, '[,"\r\n]') THEN '"' || replace(LoanPmt4, '"', '""') || '"' ELSE LoanPmt4 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanNumber5, '[,"\r\n]') THEN '"' || replace(LoanNumber5, '"', '""') || '"' ELSE LoanNumber5 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanPmt5, '[,"\r\n]') THEN '"' || replace(LoanPmt5, '"', '""') || '"' ELSE LoanPmt5 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanNumber6, '[,"\r\n]') THEN '"' || replace(LoanNumber6, '"', '""') || '"' ELSE LoanNumber6 END, '') || ',' || coalesce(CASE WHEN regexp_matches(LoanPmt6, '[,"\r\n]') THEN '"' || replace(LoanPmt6, '"', '""') || '"' ELSE LoanPmt6 END, '') || ',' || coalesce(CASE WHEN regexp_matches(Reserved, '[,"\r\n]') THEN '"' || replace(Reserved, '"', '""') || '"' ELSE Reserved END, '') || ',' || coalesce(CASE WHEN regexp_matches(EmpEligibility, '[,"\r\n]') THEN '"' || replace(EmpEligibility, '"', '""') || '"' ELSE EmpEligibility END, '') || ',' || coalesce(CAST(EmployeeNo AS VARCHAR), '')
FROM feed
