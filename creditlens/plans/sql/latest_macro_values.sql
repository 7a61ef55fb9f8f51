WITH macro_latest AS (
  SELECT
    arg_max(valor, (fecha, published_at, obs_id)) FILTER (WHERE series = 'usd_oficial' AND valor IS NOT NULL) AS usd_rate,
    arg_max(valor, (fecha, published_at, obs_id)) FILTER (WHERE series = 'reservas' AND valor IS NOT NULL) AS reserves
  FROM macro_series
)
SELECT * FROM macro_latest
