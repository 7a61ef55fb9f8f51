SELECT fact_id, ticker, statement, field, as_of, value FROM vendor_facts f
WHERE EXISTS (SELECT 1 FROM vendor_facts g WHERE g.ticker = f.ticker AND g.statement = f.statement AND g.value IS NOT NULL)
