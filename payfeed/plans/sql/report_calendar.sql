-- Every Monday run whose window overlaps the span of the pay history.
WITH span AS (SELECT min(check_date) AS lo, max(check_date) AS hi FROM pay_history),
runs AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM span, generate_series(CAST(lo - 6 AS TIMESTAMP), CAST(hi + 6 AS TIMESTAMP), INTERVAL 1 DAY) AS g(r)
  WHERE isodow(CAST(r AS DATE)) = 1 AND CAST(r AS DATE) - 2 >= lo AND CAST(r AS DATE) - 6 <= hi)
SELECT run_date, run_date - 6 AS window_start, run_date - 2 AS window_end,
  make_date(year(run_date), 1, 1) AS year_start, run_date - 2 - 365 AS trailing_start,
  CAST(floor(abs((run_date - 2) - make_date(year(run_date), 1, 1)) / 7) AS INTEGER) AS weeks,
  CAST(strftime(run_date - 2, '%Y%m%d') AS INTEGER) AS end_key
FROM runs
