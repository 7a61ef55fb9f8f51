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
), latest AS (
  SELECT arg_max(reply_id, (requested_at, reply_id)) AS reply_id FROM readable GROUP BY reply_cuit
), owed AS (
  SELECT cuit, entidad, coalesce(deuda, 0) AS debt, coalesce(situacion >= 4, false) AS distressed
  FROM debts WHERE reply_id IN (SELECT reply_id FROM latest) AND cuit IS NOT NULL AND entidad IS NOT NULL
), marked AS (
  SELECT *, NOT distressed AND EXISTS (
    SELECT 1 FROM owed x WHERE x.cuit = o.cuit AND x.distressed AND x.entidad <> o.entidad) AS hidden FROM owed o
), per_debtor AS (
  SELECT entidad, cuit, sum(debt) AS debt FROM owed GROUP BY ALL
), names AS (
  SELECT codigo_entidad, min(trim(denominacion)) AS entity_name FROM bank_entities GROUP BY 1
)
SELECT m.entidad, any_value(n.entity_name) AS entity_name, count(DISTINCT m.cuit) AS debtors, sum(m.debt) AS total_debt,
  coalesce(sum(m.debt) FILTER (m.distressed), 0) AS distressed_debt, coalesce(sum(m.debt) FILTER (m.hidden), 0) AS hidden_debt,
  CASE WHEN sum(m.debt) <> 0 THEN (SELECT max(p.debt) FROM per_debtor p WHERE p.entidad = m.entidad) / sum(m.debt) END AS top_debtor_share
FROM marked m LEFT JOIN names n ON n.codigo_entidad = m.entidad GROUP BY m.entidad
