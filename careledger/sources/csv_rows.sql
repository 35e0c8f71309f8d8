-- The data rows of all delivered files and extracts, as maps from header name to text.
-- Cut at its quotes, a line alternates between unquoted and quoted stretches. Only commas in the
-- former separate cells, and an empty one between two of the latter is an escaped quote.
WITH lines AS (
    SELECT 'delivery' AS source, delivery_id AS number, target AS label, line_no, line
    FROM load_lines
    UNION ALL
    SELECT 'extract', extract_id, kind, line_no, line FROM extract_lines
), visible AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY source, number, label) AS is_header
    FROM lines
    WHERE regexp_matches(line, '[^\t-\r\x{85}\p{Z}]')
), stretches AS (
    SELECT *, string_split(
        CASE WHEN is_header
            THEN regexp_replace(line, '^[\t-\r\x{85}\p{Z}\x{FEFF}]+', '') ELSE line END,
        '"'
    ) AS parts
    FROM visible
), split AS (
    SELECT *, string_split(array_to_string(list_transform(parts, lambda part, i: CASE
        WHEN i % 2 = 0 THEN part
        WHEN part = '' AND i > 1 AND i < len(parts) THEN '"'
        ELSE replace(part, ',', chr(1))
    END), ''), chr(1)) AS texts
    FROM stretches
), cells AS (
    SELECT source, number, label, d.line_no, position, h.texts[position] AS name,
        nullif(d.texts[position], '') AS text
    FROM split d
    JOIN (SELECT *, generate_subscripts(texts, 1) AS position FROM split WHERE is_header) h
        USING (source, number, label)
    WHERE NOT d.is_header
    QUALIFY position = max(position) OVER (PARTITION BY source, number, label, d.line_no, name)
)
SELECT source, number, label, line_no,
    map_from_entries(list((name, text) ORDER BY position)) AS cells
FROM cells
GROUP BY ALL
