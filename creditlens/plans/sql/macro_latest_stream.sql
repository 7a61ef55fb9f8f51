WITH days AS (
  SELECT series, fecha, count(*) - 1 AS revisions, arg_max(valor, (published_at, obs_id)) AS v0,
    (array_agg(valor ORDER BY published_at DESC, obs_id DESC))[1] AS valor
  FROM macro_series GROUP BY series, fecha
)
SELECT series, arg_max(fecha, fecha) AS fecha, arg_max(valor, fecha) AS valor, arg_max(revisions, fecha) AS revisions
FROM days WHERE valor IS NOT NULL GROUP BY series
