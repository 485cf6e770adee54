-- Feed rows whose values as of 00:00 UTC on the run date differ from current data.
WITH sent_m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
sent_h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14' AND entered_at < TIMESTAMPTZ '2021-08-16 00:00:00+00'
  GROUP BY company_no, employee_no, check_date),
sent_d AS (
  SELECT employee_no, check_date,
    count(*) FILTER (WHERE ded_no = 401) AS n401, count(*) FILTER (WHERE ded_no = 402) AS n402,
    count(*) FILTER (WHERE ded_no = 410) AS n410, count(*) FILTER (WHERE ded_no = 411) AS n411,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14' AND entered_at < TIMESTAMPTZ '2021-08-16 00:00:00+00'
  GROUP BY employee_no, check_date),
sent_x AS (
  SELECT m.master_id, h.check_date, h.hl, h.hh, d.n401, d.n402, d.n410, d.n411, d.dc, d.dl,
    d.n401 + d.n402 + d.n410 + d.n411 AS nn
  FROM sent_m m JOIN sent_h h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN sent_d d ON d.employee_no = h.employee_no AND d.check_date = h.check_date),
sent_y AS (SELECT master_id, sum(hh * nn) AS ytd FROM sent_x GROUP BY master_id),
sent AS (
  SELECT x.master_id, CAST(strftime(x.check_date, '%Y%m%d') AS INTEGER) AS Period, x.hl, x.nn,
    CAST(CASE WHEN m.pay_type = 'S' THEN 32 * 40 ELSE y.ytd END AS DECIMAL(18,2)) AS ytd_hours,
    CAST(NULLIF(greatest(CASE WHEN x.n401 > 0 THEN x.n401 * x.hh END, CASE WHEN x.n402 > 0 THEN x.n402 * x.hh END,
      CASE WHEN x.n410 > 0 THEN x.n410 * x.hh END, CASE WHEN x.n411 > 0 THEN x.n411 * x.hh END), 0) AS DECIMAL(18,2)) AS period_hours,
    CAST(x.hl * x.dc AS DECIMAL(18,2)) AS cont_amount, CAST(x.hl * x.dl AS DECIMAL(18,2)) AS loan_pmt
  FROM sent_x x JOIN sent_m m ON m.master_id = x.master_id JOIN sent_y y ON y.master_id = x.master_id
  WHERE x.check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'),
cur_m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
cur_h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY company_no, employee_no, check_date),
cur_d AS (
  SELECT employee_no, check_date,
    count(*) FILTER (WHERE ded_no = 401) AS n401, count(*) FILTER (WHERE ded_no = 402) AS n402,
    count(*) FILTER (WHERE ded_no = 410) AS n410, count(*) FILTER (WHERE ded_no = 411) AS n411,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY employee_no, check_date),
cur_x AS (
  SELECT m.master_id, h.check_date, h.hl, h.hh, d.n401, d.n402, d.n410, d.n411, d.dc, d.dl,
    d.n401 + d.n402 + d.n410 + d.n411 AS nn
  FROM cur_m m JOIN cur_h h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN cur_d d ON d.employee_no = h.employee_no AND d.check_date = h.check_date),
cur_y AS (SELECT master_id, sum(hh * nn) AS ytd FROM cur_x GROUP BY master_id),
cur AS (
  SELECT x.master_id, CAST(strftime(x.check_date, '%Y%m%d') AS INTEGER) AS Period, x.hl, x.nn,
    CAST(CASE WHEN m.pay_type = 'S' THEN 32 * 40 ELSE y.ytd END AS DECIMAL(18,2)) AS ytd_hours,
    CAST(NULLIF(greatest(CASE WHEN x.n401 > 0 THEN x.n401 * x.hh END, CASE WHEN x.n402 > 0 THEN x.n402 * x.hh END,
      CASE WHEN x.n410 > 0 THEN x.n410 * x.hh END, CASE WHEN x.n411 > 0 THEN x.n411 * x.hh END), 0) AS DECIMAL(18,2)) AS period_hours,
    CAST(x.hl * x.dc AS DECIMAL(18,2)) AS cont_amount, CAST(x.hl * x.dl AS DECIMAL(18,2)) AS loan_pmt
  FROM cur_x x JOIN cur_m m ON m.master_id = x.master_id JOIN cur_y y ON y.master_id = x.master_id
  WHERE x.check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14')
SELECT coalesce(s.master_id, c.master_id) AS master_id, coalesce(s.Period, c.Period) AS Period,
  CASE WHEN s.master_id IS NULL THEN 'added' WHEN c.master_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  s.ytd_hours AS sent_ytd_hours, c.ytd_hours AS current_ytd_hours,
  s.period_hours AS sent_period_hours, c.period_hours AS current_period_hours,
  s.cont_amount AS sent_cont_amount, c.cont_amount AS current_cont_amount,
  s.loan_pmt AS sent_loan_pmt, c.loan_pmt AS current_loan_pmt
FROM sent s FULL JOIN cur c ON c.master_id = s.master_id AND c.Period = s.Period
WHERE s.master_id IS NULL OR c.master_id IS NULL OR s.ytd_hours IS DISTINCT FROM c.ytd_hours OR s.period_hours IS DISTINCT FROM c.period_hours OR s.cont_amount IS DISTINCT FROM c.cont_amount OR s.loan_pmt IS DISTINCT FROM c.loan_pmt
