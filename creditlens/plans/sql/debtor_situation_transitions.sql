WITH parsed AS (
  SELECT reply_id, cuit AS reply_cuit, requested_at, http_status,
    try(json_extract(body, '$.results')) AS results_json
  FROM registry_replies
), readable AS (
  SELECT * FROM parsed WHERE http_status = 200 AND json_type(results_json) = 'ARRAY'
), debts AS (
  SELECT reply_id, reply_cuit, requested_at,
    CAST(e ->> 'identificacion' AS BIGINT) AS cuit,
    CAST(e ->> 'codigoEntidad' AS INTEGER) AS entidad,
    CAST(e ->> 'situacionDeuda' AS INTEGER) AS situacion,
    CAST(e ->> 'montoDeuda' AS DOUBLE) AS deuda,
    e ->> 'periodo' AS periodo
  FROM (SELECT *, unnest(CAST(results_json AS JSON[])) AS e FROM readable) x
), states AS (
  SELECT cuit, entidad, periodo, max(situacion) AS s FROM debts
  WHERE cuit IS NOT NULL AND entidad IS NOT NULL AND situacion IS NOT NULL AND periodo IS NOT NULL GROUP BY ALL
), moves AS (
  SELECT entidad, lag(s) OVER (PARTITION BY cuit, entidad ORDER BY periodo) AS from_situacion, s AS to_situacion FROM states
), counted AS (
  SELECT entidad, from_situacion, to_situacion, count(*) AS transitions FROM moves WHERE from_situacion IS NOT NULL GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY entidad, from_situacion) AS share FROM counted
