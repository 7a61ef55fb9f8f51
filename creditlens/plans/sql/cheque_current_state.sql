WITH chq AS (
  SELECT report_id, cuit, codigo_entidad, numero_cheque, coalesce(denunciado, false) AS denunciado,
    CASE WHEN regexp_matches(fecha_procesamiento, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fecha_procesamiento, '%Y-%m-%d')::DATE
         WHEN regexp_matches(fecha_procesamiento, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(fecha_procesamiento, '%d/%m/%Y')::DATE END AS fecha,
    monto, CAST(coalesce(len(detalles), 0) AS INTEGER) AS cantidad_detalles,
    coalesce(array_to_string(list_sort(list_distinct(list_filter(list_transform(detalles, lambda d: trim(d.causal)), lambda c: c IS NOT NULL AND c <> ''))), '; '), '') AS causales,
    received_at
  FROM cheque_reports
), cur AS (
  SELECT * FROM chq QUALIFY row_number() OVER (PARTITION BY codigo_entidad, numero_cheque ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT * FROM cur
