SELECT delivery_id, target, line_no, unnest(violations, recursive := true)
FROM ${delivered_rows}
