WITH grid AS (
  SELECT DISTINCT upper(trim(c.ticker)) AS ticker, CAST(y AS VARCHAR) || 'Q' || CAST(q AS VARCHAR) AS period
  FROM companies c, range(2012, 2026) t(y), range(1, 5) s(q)
  WHERE c.ticker IS NOT NULL
), log AS (
  SELECT upper(trim(ticker)) AS ticker, period, status, attempted_at, attempt_id FROM fetch_log
), s AS (
  SELECT ticker, period, count(*) AS attempts, arg_max(status, (attempted_at, attempt_id)) AS last_status,
    bool_or(status IN ('ok', 'no_data')) AS done
  FROM log GROUP BY 1, 2
)
SELECT g.ticker, g.period, coalesce(s.attempts, 0) AS attempts, s.last_status
FROM grid g LEFT JOIN s USING (ticker, period)
WHERE NOT coalesce(s.done, false)
