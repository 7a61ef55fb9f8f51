SELECT r.report_id, r.codigo_entidad, trim(e.denominacion) AS entity_name
FROM cheque_reports r LEFT JOIN bank_entities e USING (codigo_entidad)
