WITH printed AS (
    SELECT document_id, generate_subscripts(pages, 1) AS page_no, unnest(pages) AS page FROM card_documents),
split AS (
    SELECT *, [string_split(line, chr(9)) FOR line IN string_split(page, chr(10)) IF contains(line, chr(9))] AS parsed
    FROM printed),
table_rows AS (
    SELECT document_id, page_no, parsed[1] AS names, generate_subscripts(parsed[2:], 1) AS row_no,
        unnest(parsed[2:]) AS cells
    FROM split)
SELECT document_id, page_no::INTEGER AS page_no, row_no::INTEGER AS row_no, place::INTEGER AS column_no,
    names[place] AS column_name, nullif(text, '') AS cell
FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS text FROM table_rows)
