SELECT DISTINCT line_id, upper(trim(ticker)) AS ticker, period, statement_type, trim(account) AS account,
  CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, source, loaded_at
FROM statement_lines
WHERE ticker IS NOT NULL AND period IS NOT NULL AND account IS NOT NULL
  AND regexp_matches(period, '^[0-9]{4}Q[1-4]$') AND trim(account) <> ''
