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
),
ratios AS (
  SELECT ticker, period,
    current_assets / nullif(current_liabilities, 0) AS current_ratio,
    (current_assets - inventory) / nullif(current_liabilities, 0) AS quick_ratio,
    cash_and_equivalents / nullif(current_liabilities, 0) AS cash_ratio,
    total_liabilities / nullif(total_equity, 0) AS debt_to_equity,
    CASE WHEN total_liabilities / nullif(total_assets, 0) IS NULL THEN NULL ELSE least(total_liabilities / nullif(total_assets, 0), 1.0) END AS debt_to_assets,
    coalesce(ebit, ebitda, operating_income) / nullif(interest_expense, 0) AS interest_coverage,
    net_income / nullif(total_assets, 0) AS roa,
    net_income / nullif(total_equity, 0) AS roe,
    operating_income / nullif(revenue, 0) AS operating_margin,
    revenue / nullif(total_assets, 0) AS asset_turnover,
    total_equity
  FROM panel
)
SELECT 'current_ratio' AS ratio, count(current_ratio) AS count, count(*) - count(current_ratio) AS missing,
  avg(current_ratio) AS mean, stddev_samp(current_ratio) AS std, min(current_ratio) AS min,
  quantile_cont(current_ratio, 0.25) AS p25, quantile_cont(current_ratio, 0.5) AS p50, quantile_cont(current_ratio, 0.75) AS p75, max(current_ratio) AS max,
  count(*) FILTER (WHERE current_ratio < (SELECT quantile_cont(current_ratio, 0.01) FROM ratios) OR current_ratio > (SELECT quantile_cont(current_ratio, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'quick_ratio' AS ratio, count(quick_ratio) AS count, count(*) - count(quick_ratio) AS missing,
  avg(quick_ratio) AS mean, stddev_samp(quick_ratio) AS std, min(quick_ratio) AS min,
  quantile_cont(quick_ratio, 0.25) AS p25, quantile_cont(quick_ratio, 0.5) AS p50, quantile_cont(quick_ratio, 0.75) AS p75, max(quick_ratio) AS max,
  count(*) FILTER (WHERE quick_ratio < (SELECT quantile_cont(quick_ratio, 0.01) FROM ratios) OR quick_ratio > (SELECT quantile_cont(quick_ratio, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'cash_ratio' AS ratio, count(cash_ratio) AS count, count(*) - count(cash_ratio) AS missing,
  avg(cash_ratio) AS mean, stddev_samp(cash_ratio) AS std, min(cash_ratio) AS min,
  quantile_cont(cash_ratio, 0.25) AS p25, quantile_cont(cash_ratio, 0.5) AS p50, quantile_cont(cash_ratio, 0.75) AS p75, max(cash_ratio) AS max,
  count(*) FILTER (WHERE cash_ratio < (SELECT quantile_cont(cash_ratio, 0.01) FROM ratios) OR cash_ratio > (SELECT quantile_cont(cash_ratio, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'debt_to_equity' AS ratio, count(debt_to_equity) AS count, count(*) - count(debt_to_equity) AS missing,
  avg(debt_to_equity) AS mean, stddev_samp(debt_to_equity) AS std, min(debt_to_equity) AS min,
  quantile_cont(debt_to_equity, 0.25) AS p25, quantile_cont(debt_to_equity, 0.5) AS p50, quantile_cont(debt_to_equity, 0.75) AS p75, max(debt_to_equity) AS max,
  count(*) FILTER (WHERE debt_to_equity < (SELECT quantile_cont(debt_to_equity, 0.01) FROM ratios) OR debt_to_equity > (SELECT quantile_cont(debt_to_equity, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'debt_to_assets' AS ratio, count(debt_to_assets) AS count, count(*) - count(debt_to_assets) AS missing,
  avg(debt_to_assets) AS mean, stddev_samp(debt_to_assets) AS std, min(debt_to_assets) AS min,
  quantile_cont(debt_to_assets, 0.25) AS p25, quantile_cont(debt_to_assets, 0.5) AS p50, quantile_cont(debt_to_assets, 0.75) AS p75, max(debt_to_assets) AS max,
  count(*) FILTER (WHERE debt_to_assets < (SELECT quantile_cont(debt_to_assets, 0.01) FROM ratios) OR debt_to_assets > (SELECT quantile_cont(debt_to_assets, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'interest_coverage' AS ratio, count(interest_coverage) AS count, count(*) - count(interest_coverage) AS missing,
  avg(interest_coverage) AS mean, stddev_samp(interest_coverage) AS std, min(interest_coverage) AS min,
  quantile_cont(interest_coverage, 0.25) AS p25, quantile_cont(interest_coverage, 0.5) AS p50, quantile_cont(interest_coverage, 0.75) AS p75, max(interest_coverage) AS max,
  count(*) FILTER (WHERE interest_coverage < (SELECT quantile_cont(interest_coverage, 0.01) FROM ratios) OR interest_coverage > (SELECT quantile_cont(interest_coverage, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'roa' AS ratio, count(roa) AS count, count(*) - count(roa) AS missing,
  avg(roa) AS mean, stddev_samp(roa) AS std, min(roa) AS min,
  quantile_cont(roa, 0.25) AS p25, quantile_cont(roa, 0.5) AS p50, quantile_cont(roa, 0.75) AS p75, max(roa) AS max,
  count(*) FILTER (WHERE roa < (SELECT quantile_cont(roa, 0.01) FROM ratios) OR roa > (SELECT quantile_cont(roa, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'roe' AS ratio, count(roe) AS count, count(*) - count(roe) AS missing,
  avg(roe) AS mean, stddev_samp(roe) AS std, min(roe) AS min,
  quantile_cont(roe, 0.25) AS p25, quantile_cont(roe, 0.5) AS p50, quantile_cont(roe, 0.75) AS p75, max(roe) AS max,
  count(*) FILTER (WHERE roe < (SELECT quantile_cont(roe, 0.01) FROM ratios) OR roe > (SELECT quantile_cont(roe, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'operating_margin' AS ratio, count(operating_margin) AS count, count(*) - count(operating_margin) AS missing,
  avg(operating_margin) AS mean, stddev_samp(operating_margin) AS std, min(operating_margin) AS min,
  quantile_cont(operating_margin, 0.25) AS p25, quantile_cont(operating_margin, 0.5) AS p50, quantile_cont(operating_margin, 0.75) AS p75, max(operating_margin) AS max,
  count(*) FILTER (WHERE operating_margin < (SELECT quantile_cont(operating_margin, 0.01) FROM ratios) OR operating_margin > (SELECT quantile_cont(operating_margin, 0.99) FROM ratios)) AS outliers
FROM ratios
UNION ALL
SELECT 'asset_turnover' AS ratio, count(asset_turnover) AS count, count(*) - count(asset_turnover) AS missing,
  avg(asset_turnover) AS mean, stddev_samp(asset_turnover) AS std, min(asset_turnover) AS min,
  quantile_cont(asset_turnover, 0.25) AS p25, quantile_cont(asset_turnover, 0.5) AS p50, quantile_cont(asset_turnover, 0.75) AS p75, max(asset_turnover) AS max,
  count(*) FILTER (WHERE asset_turnover < (SELECT quantile_cont(asset_turnover, 0.01) FROM ratios) OR asset_turnover > (SELECT quantile_cont(asset_turnover, 0.99) FROM ratios)) AS outliers
FROM ratios
