SELECT * FROM price_bars
WHERE trade_date >= (SELECT max(trade_date) + INTERVAL 1 DAY - INTERVAL 1825 DAY FROM price_bars)
  AND trade_date < (SELECT max(trade_date) + INTERVAL 1 DAY FROM price_bars)
