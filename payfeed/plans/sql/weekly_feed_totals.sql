-- What the weekly feed sent per 2021 run week and plan location.
WITH m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-25'
  GROUP BY company_no, employee_no, check_date),
d AS (
  SELECT employee_no, check_date,
    count(*) FILTER (WHERE ded_no = 401) AS n401, count(*) FILTER (WHERE ded_no = 402) AS n402,
    count(*) FILTER (WHERE ded_no = 410) AS n410, count(*) FILTER (WHERE ded_no = 411) AS n411,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-25'
  GROUP BY employee_no, check_date),
x AS (
  SELECT m.master_id, h.check_date, h.hl, h.hh, d.n401, d.n402, d.n410, d.n411, d.dc, d.dl,
    d.n401 + d.n402 + d.n410 + d.n411 AS nn
  FROM m JOIN h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN d ON d.employee_no = h.employee_no AND d.check_date = h.check_date),
runs AS (SELECT CAST(r AS DATE) AS run_date FROM generate_series(TIMESTAMP '2021-01-04', TIMESTAMP '2021-12-27', INTERVAL 7 DAY) g(r)),
cal AS (SELECT run_date, run_date - 6 AS s, run_date - 2 AS e, make_date(year(run_date), 1, 1) AS y,
          CAST(floor(abs((run_date - 2) - make_date(year(run_date), 1, 1)) / 7) AS INTEGER) AS w FROM runs),
y AS (SELECT cal.run_date, x.master_id, sum(x.hh * x.nn) AS ytd FROM cal JOIN x ON x.check_date BETWEEN cal.y AND cal.e
      GROUP BY cal.run_date, x.master_id),
rows AS (
  SELECT cal.run_date, m.master_id, m.pay_type, CASE m.company_no WHEN 1 THEN 1 WHEN 30 THEN 2 END AS LocationCode,
    x.hl * x.dc AS cont, x.hl * x.dl AS loan,
    NULLIF(greatest(CASE WHEN x.n401 > 0 THEN x.n401 * x.hh END, CASE WHEN x.n402 > 0 THEN x.n402 * x.hh END,
      CASE WHEN x.n410 > 0 THEN x.n410 * x.hh END, CASE WHEN x.n411 > 0 THEN x.n411 * x.hh END), 0) AS period_hours
  FROM cal JOIN x ON x.check_date BETWEEN greatest(cal.s, cal.y) AND cal.e JOIN m ON m.master_id = x.master_id)
SELECT run_date, LocationCode, count(*) AS feed_rows, count(DISTINCT master_id) AS employees,
  CAST(sum(cont) AS DECIMAL(28,2)) AS cont_amount, CAST(sum(loan) AS DECIMAL(28,2)) AS loan_pmt,
  CAST(coalesce(sum(period_hours), 0) AS DECIMAL(28,2)) AS period_hours,
  count(*) FILTER (WHERE pay_type = 'S') AS salaried_rows
FROM rows GROUP BY run_date, LocationCode
