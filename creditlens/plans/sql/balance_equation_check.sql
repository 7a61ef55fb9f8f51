WITH panel AS (
  SELECT ticker, period,
  arg_min(value, line_id) FILTER (WHERE account = 'total_assets') AS total_assets,
  arg_min(value, line_id) FILTER (WHERE account = 'current_assets') AS current_assets,
  arg_min(value, line_id) FILTER (WHERE account = 'cash_and_equivalents') AS cash_and_equivalents,
  arg_min(value, line_id) FILTER (WHERE account = 'inventory') AS inventory,
  arg_min(value, line_id) FILTER (WHERE account = 'accounts_receivable') AS accounts_receivable,
  arg_min(value, line_id) FILTER (WHERE account = 'current_liabilities') AS current_liabilities,
  arg_min(value, line_id) FILTER (WHERE account = 'total_liabilities') AS total_liabilities,
  arg_min(value, line_id) FILTER (WHERE account = 'financial_debt') AS financial_debt,
  arg_min(value, line_id) FILTER (WHERE account = 'total_equity') AS total_equity,
  arg_min(value, line_id) FILTER (WHERE account = 'revenue') AS revenue,
  arg_min(value, line_id) FILTER (WHERE account = 'cost_of_sales') AS cost_of_sales,
  arg_min(value, line_id) FILTER (WHERE account = 'operating_income') AS operating_income,
  arg_min(value, line_id) FILTER (WHERE account = 'ebit') AS ebit,
  arg_min(value, line_id) FILTER (WHERE account = 'ebitda') AS ebitda,
  arg_min(value, line_id) FILTER (WHERE account = 'interest_expense') AS interest_expense,
  arg_min(value, line_id) FILTER (WHERE account = 'income_tax') AS income_tax,
  arg_min(value, line_id) FILTER (WHERE account = 'net_income') AS net_income,
  arg_min(value, line_id) FILTER (WHERE account = 'operating_cash_flow') AS operating_cash_flow,
  arg_min(value, line_id) FILTER (WHERE account = 'capital_expenditure') AS capital_expenditure,
  arg_min(value, line_id) FILTER (WHERE account = 'dividends_paid') AS dividends_paid
  FROM (
    SELECT line_id, upper(trim(ticker)) AS ticker, period,
      CASE lower(trim(account))
      WHEN 'total assets' THEN 'total_assets'
      WHEN 'activo total' THEN 'total_assets'
      WHEN 'current assets' THEN 'current_assets'
      WHEN 'activo corriente' THEN 'current_assets'
      WHEN 'cash and equivalents' THEN 'cash_and_equivalents'
      WHEN 'efectivo y equivalentes' THEN 'cash_and_equivalents'
      WHEN 'inventory' THEN 'inventory'
      WHEN 'inventarios' THEN 'inventory'
      WHEN 'accounts receivable' THEN 'accounts_receivable'
      WHEN 'creditos por ventas' THEN 'accounts_receivable'
      WHEN 'current liabilities' THEN 'current_liabilities'
      WHEN 'pasivo corriente' THEN 'current_liabilities'
      WHEN 'total liabilities' THEN 'total_liabilities'
      WHEN 'pasivo total' THEN 'total_liabilities'
      WHEN 'financial debt' THEN 'financial_debt'
      WHEN 'deudas financieras' THEN 'financial_debt'
      WHEN 'total equity' THEN 'total_equity'
      WHEN 'patrimonio neto' THEN 'total_equity'
      WHEN 'revenue' THEN 'revenue'
      WHEN 'ventas' THEN 'revenue'
      WHEN 'ingresos' THEN 'revenue'
      WHEN 'cost of sales' THEN 'cost_of_sales'
      WHEN 'costo de ventas' THEN 'cost_of_sales'
      WHEN 'operating income' THEN 'operating_income'
      WHEN 'resultado operativo' THEN 'operating_income'
      WHEN 'ebit' THEN 'ebit'
      WHEN 'ebitda' THEN 'ebitda'
      WHEN 'interest expense' THEN 'interest_expense'
      WHEN 'gastos financieros' THEN 'interest_expense'
      WHEN 'income tax' THEN 'income_tax'
      WHEN 'impuesto a las ganancias' THEN 'income_tax'
      WHEN 'net income' THEN 'net_income'
      WHEN 'resultado neto' THEN 'net_income'
      WHEN 'operating cash flow' THEN 'operating_cash_flow'
      WHEN 'flujo de efectivo operativo' THEN 'operating_cash_flow'
      WHEN 'capital expenditure' THEN 'capital_expenditure'
      WHEN 'inversiones en bienes de uso' THEN 'capital_expenditure'
      WHEN 'dividends paid' THEN 'dividends_paid'
      WHEN 'dividendos pagados' THEN 'dividends_paid'
      END AS account,
      CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value
    FROM statement_lines
    WHERE ticker IS NOT NULL AND period IS NOT NULL AND account IS NOT NULL
  ) l
  WHERE account IS NOT NULL AND value IS NOT NULL
  GROUP BY ticker, period
)
SELECT ticker, period, balance_gap, coalesce(abs(balance_gap) > 0.01 * abs(total_assets), false) AS unbalanced,
  coalesce(revenue < 0, false) AS negative_revenue
FROM (SELECT *, total_assets - (total_liabilities + total_equity) AS balance_gap FROM panel) p
WHERE coalesce(abs(balance_gap) > 0.01 * abs(total_assets), false) OR coalesce(revenue < 0, false)
