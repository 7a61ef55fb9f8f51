WITH grid AS (
  SELECT DISTINCT upper(trim(c.ticker)) AS ticker, CAST(y AS VARCHAR) || 'Q' || CAST(q AS VARCHAR) AS period
  FROM companies c, range(2012, 2026) t(y), range(1, 5) s(q)
  WHERE c.ticker IS NOT NULL
)
SELECT ticker, period FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM statement_lines l WHERE upper(trim(l.ticker)) = g.ticker AND l.period = g.period)
