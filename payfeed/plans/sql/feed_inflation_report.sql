-- As-written and corrected feed values side by side, with the line counts behind them.
WITH w_m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
w_h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY company_no, employee_no, check_date),
w_d AS (
  SELECT employee_no, check_date,
    count(*) FILTER (WHERE ded_no = 401) AS n401, count(*) FILTER (WHERE ded_no = 402) AS n402,
    count(*) FILTER (WHERE ded_no = 410) AS n410, count(*) FILTER (WHERE ded_no = 411) AS n411,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY employee_no, check_date),
w_x AS (
  SELECT m.master_id, h.check_date, h.hl, h.hh, d.n401, d.n402, d.n410, d.n411, d.dc, d.dl,
    d.n401 + d.n402 + d.n410 + d.n411 AS nn
  FROM w_m m JOIN w_h h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN w_d d ON d.employee_no = h.employee_no AND d.check_date = h.check_date),
w_y AS (SELECT master_id, sum(hh * nn) AS ytd FROM w_x GROUP BY master_id),
w AS (
  SELECT x.master_id, CAST(strftime(x.check_date, '%Y%m%d') AS INTEGER) AS Period, x.hl, x.nn,
    CAST(CASE WHEN m.pay_type = 'S' THEN 32 * 40 ELSE y.ytd END AS DECIMAL(18,2)) AS ytd_hours,
    CAST(NULLIF(greatest(CASE WHEN x.n401 > 0 THEN x.n401 * x.hh END, CASE WHEN x.n402 > 0 THEN x.n402 * x.hh END,
      CASE WHEN x.n410 > 0 THEN x.n410 * x.hh END, CASE WHEN x.n411 > 0 THEN x.n411 * x.hh END), 0) AS DECIMAL(18,2)) AS period_hours,
    CAST(x.hl * x.dc AS DECIMAL(18,2)) AS cont_amount, CAST(x.hl * x.dl AS DECIMAL(18,2)) AS loan_pmt
  FROM w_x x JOIN w_m m ON m.master_id = x.master_id JOIN w_y y ON y.master_id = x.master_id
  WHERE x.check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'),
k_m AS (SELECT * FROM employee_master WHERE company_no IN (1, 30)),
k_h AS (
  SELECT company_no, employee_no, check_date, count(*) AS hl, coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hh
  FROM pay_history
  WHERE company_no IN (1, 30) AND check_date BETWEEN DATE '2021-01-01' AND DATE '2021-08-14'
  GROUP BY company_no, employee_no, check_date),
k_d AS (
  SELECT company_no, employee_no, check_date, count(*) AS nn,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (401, 402)), 0) AS dc,
    coalesce(sum(ded_amount) FILTER (WHERE ded_no IN (410, 411)), 0) AS dl
  FROM deductions
  WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411) AND check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
  GROUP BY company_no, employee_no, check_date),
k_y AS (SELECT company_no, employee_no, sum(hh) AS ytd FROM k_h GROUP BY company_no, employee_no),
k AS (
  SELECT m.master_id, CAST(strftime(h.check_date, '%Y%m%d') AS INTEGER) AS Period,
    CAST(CASE WHEN m.pay_type = 'S' THEN 32 * 40 ELSE y.ytd END AS DECIMAL(18,2)) AS ytd_hours,
    CAST(NULLIF(h.hh, 0) AS DECIMAL(18,2)) AS period_hours, CAST(d.dc AS DECIMAL(18,2)) AS cont_amount,
    CAST(d.dl AS DECIMAL(18,2)) AS loan_pmt
  FROM k_m m JOIN k_h h ON h.company_no = m.company_no AND h.employee_no = m.employee_no
  JOIN k_d d ON d.company_no = h.company_no AND d.employee_no = h.employee_no AND d.check_date = h.check_date
  JOIN k_y y ON y.company_no = m.company_no AND y.employee_no = m.employee_no
  WHERE h.check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'),
f AS (
  SELECT m.master_id, CAST(strftime(d.check_date, '%Y%m%d') AS INTEGER) AS Period, count(*) AS foreign_lines
  FROM employee_master m JOIN deductions d ON d.employee_no = m.employee_no AND d.company_no <> m.company_no
  WHERE m.company_no IN (1, 30) AND d.ded_no IN (401, 402, 410, 411) AND d.check_date BETWEEN DATE '2021-08-10' AND DATE '2021-08-14'
  GROUP BY 1, 2)
SELECT coalesce(w.master_id, k.master_id) AS master_id, coalesce(w.Period, k.Period) AS Period,
  w.ytd_hours AS written_ytd_hours,
  w.period_hours AS written_period_hours,
  w.cont_amount AS written_cont_amount,
  w.loan_pmt AS written_loan_pmt,
  k.ytd_hours AS corrected_ytd_hours,
  k.period_hours AS corrected_period_hours,
  k.cont_amount AS corrected_cont_amount,
  k.loan_pmt AS corrected_loan_pmt,
  w.hl AS history_lines, w.nn AS matched_lines, CASE WHEN w.master_id IS NOT NULL THEN coalesce(f.foreign_lines, 0) END AS foreign_lines,
  (w.master_id IS NOT NULL AND k.master_id IS NOT NULL AND (w.ytd_hours IS DISTINCT FROM k.ytd_hours OR w.period_hours IS DISTINCT FROM k.period_hours OR w.cont_amount IS DISTINCT FROM k.cont_amount OR w.loan_pmt IS DISTINCT FROM k.loan_pmt)) AS inflated
FROM w FULL JOIN k ON k.master_id = w.master_id AND k.Period = w.Period
LEFT JOIN f ON f.master_id = coalesce(w.master_id, k.master_id) AND f.Period = coalesce(w.Period, k.Period)
