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
)
SELECT reply_id, cuit, entidad, situacion, deuda, periodo, requested_at FROM debts
