-- Posting lag in hours after 00:00 UTC of the check date, per table, company and month.
WITH l AS (
  SELECT 'pay_history' AS source, company_no, check_date, (epoch(entered_at) - (check_date - DATE '1970-01-01') * 86400) / 3600.0 AS lag FROM pay_history
  UNION ALL
  SELECT 'deductions', company_no, check_date, (epoch(entered_at) - (check_date - DATE '1970-01-01') * 86400) / 3600.0 FROM deductions)
SELECT source, company_no, CAST(date_trunc('month', check_date) AS DATE) AS month, count(*) AS lines,
  count(*) FILTER (WHERE lag > 72) AS late_lines, max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours
FROM l GROUP BY 1, 2, 3
