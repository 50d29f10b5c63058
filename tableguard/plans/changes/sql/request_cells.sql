-- uses: column_limits
-- Each cell of each distinct request, and whether its text is valid for the column it names.
SELECT row_id, col_name, col_text,
       col_text IS NULL OR CASE kind
           WHEN 'text' THEN length(col_text) <= high
           WHEN 'integer' THEN regexp_full_match(col_text, '[+-]?[0-9]+')
               AND try_cast(col_text AS BIGINT) BETWEEN low AND high
           WHEN 'decimal' THEN regexp_full_match(col_text, '[+-]?0*[0-9](\.[0-9][0-9]?)?')
           WHEN 'date' THEN regexp_full_match(col_text, '[1-9][0-9]{3}-[0-9][0-9]?-[0-9][0-9]?')
               AND try_cast(col_text AS DATE) IS NOT NULL
       END IS TRUE AS is_valid
FROM (SELECT row_id, unnest(cells, recursive := true) FROM (SELECT DISTINCT row_id, cells FROM write_request))
LEFT JOIN column_limits ON column_name = col_name
