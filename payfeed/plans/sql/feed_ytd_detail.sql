-- The year-to-date detail feed: each YTD history line x contribution group x loan group.
WITH m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
l AS (SELECT company_no, employee_no, check_date, (reg_hours + ovt_hours + oth_hours) AS hours FROM pay_history
      WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'),
ytd AS (SELECT company_no, employee_no, sum(reg_hours + ovt_hours + oth_hours) AS hours FROM pay_history
        WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14' GROUP BY company_no, employee_no),
ann AS (SELECT company_no, employee_no, sum(reg_hours + ovt_hours + oth_hours) AS hours FROM pay_history
        WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2020-08-14' AND DATE '2021-08-14' GROUP BY company_no, employee_no),
c AS (SELECT company_no, employee_no, check_date, ded_no, sum(ded_amount) AS amount FROM deductions
      WHERE company_no IN (1, 30) AND ded_no IN (401, 402) AND check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
      GROUP BY company_no, employee_no, check_date, ded_no),
lo AS (SELECT company_no, employee_no, check_date, ded_no, sum(ded_amount) AS amount FROM deductions
       WHERE company_no IN (1, 30) AND ded_no IN (410, 411) AND check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
       GROUP BY company_no, employee_no, check_date, ded_no)
SELECT
  m.master_id AS MASTER_ID,
  CASE WHEN m.employee_no > 0 THEN 'FEED1' END AS RECORD_TYPE,
  CASE WHEN m.employee_no > 0 THEN 100001 END AS EMPLOYERID,
  CASE WHEN m.employee_no > 0 THEN 7 END AS CYCLE,
  CAST(strftime(l.check_date, '%Y%m%d') AS INTEGER) AS PERIOD,
  m.ssn AS SSN,
  CASE m.company_no WHEN 1 THEN 1 WHEN 30 THEN 2 END AS LOCATION_CODE,
  trim(m.last_name) AS LAST_NAME,
  trim(m.first_name) AS FIRST_NAME,
  left(trim(m.middle_name), 1) AS MI,
  trim(m.addr1) AS ADDR1,
  trim(m.addr2) AS ADDR2,
  trim(m.city) AS CITY,
  m.state_code AS STATE,
  trim(m.zip_code) AS ZIP,
  '' AS ZIP2,
  CASE m.status_code WHEN 'I' THEN 'T' WHEN 'A' THEN 'A' END AS EMPLOYEE_STATUS_CODE,
  CAST(strftime(m.birth_date, '%Y%m%d') AS INTEGER) AS BIRTHDATE,
  CAST(strftime(m.hire_date, '%Y%m%d') AS INTEGER) AS HIREDATE,
  CAST(strftime(m.term_date, '%Y%m%d') AS INTEGER) AS TERMDATE,
  CAST(strftime(m.adj_hire_date, '%Y%m%d') AS INTEGER) AS ADJHIREDATE,
  CAST(ytd.hours AS DECIMAL(18,2)) AS YTDHOURS,
  CAST(l.hours AS DECIMAL(18,2)) AS PERIODHOURS,
  CAST(ann.hours AS DECIMAL(18,2)) AS ANNUALHOURS,
  'A' AS SOURCECODE1,
  CAST(c.amount AS DECIMAL(10,2)) AS CONTAMOUNT1,
  '' AS SOURCECODE2,
  '' AS CONTAMOUNT2,
  '' AS SOURCECODE3,
  '' AS CONTAMOUNT3,
  '' AS SOURCECODE4,
  '' AS CONTAMOUNT4,
  '' AS SOURCECODE5,
  '' AS CONTAMOUNT5,
  '' AS SOURCECODE6,
  '' AS CONTAMOUNT6,
  '' AS LOANNUMBER1,
  CAST(lo.amount AS DECIMAL(10,2)) AS LOANPMT1,
  '' AS LOANNUMBER2,
  '' AS LOANPMT2,
  '' AS LOANNUMBER3,
  '' AS LOANPMT3,
  '' AS LOANNUMBER4,
  '' AS LOANPMT4,
  '' AS LOANNUMBER5,
  '' AS LOANPMT5,
  '' AS LOANNUMBER6,
  '' AS LOANPMT6,
  m.employee_no AS EMPLOYEENO
FROM l JOIN m ON m.company_no = l.company_no AND m.employee_no = l.employee_no
JOIN ytd ON ytd.company_no = m.company_no AND ytd.employee_no = m.employee_no
JOIN ann ON ann.company_no = m.company_no AND ann.employee_no = m.employee_no
JOIN c ON c.company_no = m.company_no AND c.employee_no = m.employee_no
JOIN lo ON lo.company_no = m.company_no AND lo.employee_no = m.employee_no
