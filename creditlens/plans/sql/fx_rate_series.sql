WITH days AS (
  SELECT series, fecha, compra, venta, valor FROM macro_series
  QUALIFY row_number() OVER (PARTITION BY series, fecha ORDER BY published_at DESC, obs_id DESC) = 1
)
SELECT fecha, compra, venta, valor AS promedio FROM days WHERE series = 'usd_oficial'
