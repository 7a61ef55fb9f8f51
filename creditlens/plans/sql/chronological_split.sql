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
),
bounds AS (
  SELECT
    quantile_cont(current_ratio, 0.01) AS current_ratio_lo, quantile_cont(current_ratio, 0.99) AS current_ratio_hi,
    quantile_cont(quick_ratio, 0.01) AS quick_ratio_lo, quantile_cont(quick_ratio, 0.99) AS quick_ratio_hi,
    quantile_cont(cash_ratio, 0.01) AS cash_ratio_lo, quantile_cont(cash_ratio, 0.99) AS cash_ratio_hi,
    quantile_cont(debt_to_equity, 0.01) AS debt_to_equity_lo, quantile_cont(debt_to_equity, 0.99) AS debt_to_equity_hi,
    quantile_cont(debt_to_assets, 0.01) AS debt_to_assets_lo, quantile_cont(debt_to_assets, 0.99) AS debt_to_assets_hi,
    quantile_cont(interest_coverage, 0.01) AS interest_coverage_lo, quantile_cont(interest_coverage, 0.99) AS interest_coverage_hi,
    quantile_cont(roa, 0.01) AS roa_lo, quantile_cont(roa, 0.99) AS roa_hi,
    quantile_cont(roe, 0.01) AS roe_lo, quantile_cont(roe, 0.99) AS roe_hi,
    quantile_cont(operating_margin, 0.01) AS operating_margin_lo, quantile_cont(operating_margin, 0.99) AS operating_margin_hi,
    quantile_cont(asset_turnover, 0.01) AS asset_turnover_lo, quantile_cont(asset_turnover, 0.99) AS asset_turnover_hi
  FROM ratios
), wins AS (
  SELECT ticker, period,
    CASE WHEN current_ratio IS NULL THEN NULL ELSE least(greatest(current_ratio, current_ratio_lo), current_ratio_hi) END AS current_ratio,
    CASE WHEN quick_ratio IS NULL THEN NULL ELSE least(greatest(quick_ratio, quick_ratio_lo), quick_ratio_hi) END AS quick_ratio,
    CASE WHEN cash_ratio IS NULL THEN NULL ELSE least(greatest(cash_ratio, cash_ratio_lo), cash_ratio_hi) END AS cash_ratio,
    CASE WHEN debt_to_equity IS NULL THEN NULL ELSE least(greatest(debt_to_equity, debt_to_equity_lo), debt_to_equity_hi) END AS debt_to_equity,
    CASE WHEN debt_to_assets IS NULL THEN NULL ELSE least(greatest(debt_to_assets, debt_to_assets_lo), debt_to_assets_hi) END AS debt_to_assets,
    CASE WHEN interest_coverage IS NULL THEN NULL ELSE least(greatest(interest_coverage, interest_coverage_lo), interest_coverage_hi) END AS interest_coverage,
    CASE WHEN roa IS NULL THEN NULL ELSE least(greatest(roa, roa_lo), roa_hi) END AS roa,
    CASE WHEN roe IS NULL THEN NULL ELSE least(greatest(roe, roe_lo), roe_hi) END AS roe,
    CASE WHEN operating_margin IS NULL THEN NULL ELSE least(greatest(operating_margin, operating_margin_lo), operating_margin_hi) END AS operating_margin,
    CASE WHEN asset_turnover IS NULL THEN NULL ELSE least(greatest(asset_turnover, asset_turnover_lo), asset_turnover_hi) END AS asset_turnover
  FROM ratios, bounds
),
yearly AS (
  SELECT ticker, CAST(substr(period, 1, 4) AS INTEGER) AS year, sum(net_income) AS ni
  FROM panel WHERE net_income IS NOT NULL GROUP BY 1, 2
), runs AS (
  SELECT ticker, min(year) AS first_year, max(year) AS last_year, max(year) - min(year) + 1 AS years
  FROM (SELECT ticker, year, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS grp FROM yearly WHERE ni < 0) t
  GROUP BY ticker, grp HAVING max(year) - min(year) + 1 >= 3
), ev AS (
  SELECT DISTINCT upper(trim(ticker)) AS ticker, CAST(year(event_date) AS VARCHAR) || 'Q' || CAST(quarter(event_date) AS VARCHAR) AS period
  FROM credit_events
  WHERE lower(trim(event_type)) IN ('restructuring', 'suspension', 'technical_default', 'auditor_qualification', 'going_concern_doubt')
), labelled AS (
  SELECT p.ticker, p.period,
    EXISTS (SELECT 1 FROM ev WHERE ev.ticker = p.ticker AND ev.period = p.period) AS has_event,
    coalesce(p.total_equity < 0, false) AS negative_equity,
    EXISTS (SELECT 1 FROM runs r WHERE r.ticker = p.ticker AND CAST(substr(p.period, 1, 4) AS INTEGER) BETWEEN r.first_year AND r.last_year) AS loss_run
  FROM panel p
), lab AS (
  SELECT w.*, CAST(l.has_event OR l.negative_equity OR l.loss_run AS INTEGER) AS target FROM wins w JOIN labelled l USING (ticker, period)
), pos AS (
  SELECT *, row_number() OVER (ORDER BY period, ticker) - 1 AS pos, count(*) OVER () AS n FROM lab
), split AS (
  SELECT *, CASE WHEN pos >= n - floor(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM pos
)
SELECT ticker, period, split,
  coalesce((SELECT max(period) FILTER (WHERE split = 'train') = min(period) FILTER (WHERE split = 'test') FROM split), false) AS straddles
FROM split
