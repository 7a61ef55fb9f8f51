WITH days AS (
  SELECT series, fecha, compra, venta, valor FROM macro_series
  QUALIFY row_number() OVER (PARTITION BY series, fecha ORDER BY published_at DESC, obs_id DESC) = 1
), p AS (
  SELECT series, fecha, lag(fecha) OVER w AS prev_fecha, lag(valor) OVER w AS prev_valor, valor
  FROM days WHERE series IN ('usd_oficial', 'usd_blue') AND valor IS NOT NULL
  WINDOW w AS (PARTITION BY series ORDER BY fecha)
)
SELECT *, valor / nullif(prev_valor, 0) - 1 AS change FROM p WHERE valor / nullif(prev_valor, 0) - 1 > 0.05
