WITH vf AS (
  SELECT *, CASE field
      WHEN 'Total Assets' THEN 'total_assets'
      WHEN 'Total Current Assets' THEN 'current_assets'
      WHEN 'Cash And Cash Equivalents' THEN 'cash'
      WHEN 'Inventory' THEN 'inventory'
      WHEN 'Total Liabilities Net Minority Interest' THEN 'total_liabilities'
      WHEN 'Total Current Liabilities' THEN 'current_liabilities'
      WHEN 'Total Debt' THEN 'total_debt'
      WHEN 'Interest Expense' THEN 'interest_expense'
      WHEN 'Total Equity Gross Minority Interest' THEN 'total_equity'
      WHEN 'Retained Earnings' THEN 'retained_earnings'
      WHEN 'Total Revenue' THEN 'revenue'
      WHEN 'Operating Income' THEN 'operating_income'
      WHEN 'Net Income' THEN 'net_income'
      WHEN 'EBIT' THEN 'ebit'
      WHEN 'EBITDA' THEN 'ebitda'
    END AS std
  FROM vendor_facts WHERE statement IN ('balance_sheet', 'income_stmt')
), vp AS (
  SELECT ticker, as_of, bool_or(statement = 'balance_sheet') AS has_bs, bool_or(statement = 'income_stmt') AS has_is,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'total_assets') AS total_assets,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'current_assets') AS current_assets,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'cash') AS cash,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'inventory') AS inventory,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'total_liabilities') AS total_liabilities,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'current_liabilities') AS current_liabilities,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'total_debt') AS total_debt,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'interest_expense') AS interest_expense,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'total_equity') AS total_equity,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'retained_earnings') AS retained_earnings,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'revenue') AS revenue,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'operating_income') AS operating_income,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'net_income') AS net_income,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'ebit') AS ebit,
    arg_max(value, (statement = 'income_stmt', fact_id)) FILTER (WHERE std = 'ebitda') AS ebitda
  FROM vf GROUP BY ticker, as_of
), vr AS (
  SELECT ticker, as_of,
    current_assets / nullif(current_liabilities, 0) AS current_ratio,
    (current_assets - coalesce(inventory, 0)) / nullif(current_liabilities, 0) AS quick_ratio,
    cash / nullif(current_liabilities, 0) AS cash_ratio,
    total_liabilities / nullif(total_equity, 0) AS debt_to_equity,
    total_liabilities / nullif(total_assets, 0) AS debt_to_assets,
    coalesce(ebit, operating_income) / nullif(abs(coalesce(interest_expense, 0)), 0) AS interest_coverage,
    net_income / nullif(total_assets, 0) AS roa,
    net_income / nullif(total_equity, 0) AS roe,
    operating_income / nullif(revenue, 0) AS operating_margin,
    revenue / nullif(total_assets, 0) AS asset_turnover,
    total_assets, total_liabilities, total_equity, revenue, net_income
  FROM vp WHERE has_bs AND current_assets IS NOT NULL
)
SELECT * FROM vr
