WITH l AS (
  SELECT upper(trim(ticker)) AS ticker,
    CASE lower(trim(account))
      WHEN 'total assets' THEN 'Total Assets'
      WHEN 'activo total' THEN 'Total Assets'
      WHEN 'current assets' THEN 'Current Assets'
      WHEN 'activo corriente' THEN 'Current Assets'
      WHEN 'cash and equivalents' THEN 'Cash and Equivalents'
      WHEN 'efectivo y equivalentes' THEN 'Cash and Equivalents'
      WHEN 'current liabilities' THEN 'Current Liabilities'
      WHEN 'pasivo corriente' THEN 'Current Liabilities'
      WHEN 'total liabilities' THEN 'Total Liabilities'
      WHEN 'pasivo total' THEN 'Total Liabilities'
      WHEN 'total equity' THEN 'Total Equity'
      WHEN 'patrimonio neto' THEN 'Total Equity'
      WHEN 'revenue' THEN 'Revenue'
      WHEN 'ventas' THEN 'Revenue'
      WHEN 'ingresos' THEN 'Revenue'
      WHEN 'operating income' THEN 'Operating Income'
      WHEN 'resultado operativo' THEN 'Operating Income'
      WHEN 'interest expense' THEN 'Interest Expense'
      WHEN 'gastos financieros' THEN 'Interest Expense'
      WHEN 'net income' THEN 'Net Income'
      WHEN 'resultado neto' THEN 'Net Income'
    END AS acc
  FROM statement_lines WHERE ticker IS NOT NULL AND account IS NOT NULL
), req(missing_account) AS (VALUES ('Total Assets'), ('Total Liabilities'), ('Total Equity'), ('Current Assets'), ('Current Liabilities'), ('Revenue'), ('Operating Income'), ('Net Income'), ('Cash and Equivalents'), ('Interest Expense'))
SELECT t.ticker, req.missing_account
FROM (SELECT DISTINCT ticker FROM l) t CROSS JOIN req
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.ticker = t.ticker AND l.acc = req.missing_account)
