SELECT number AS delivery_id, label AS target, line_no, cells
FROM ${csv_rows}
WHERE source = 'delivery'
