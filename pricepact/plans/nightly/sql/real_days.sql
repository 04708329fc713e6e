-- Every calendar day that the extracts name, as its text and as a date.
SELECT text, try_strptime(text, '%Y%m%d')::DATE AS day
FROM (
    SELECT created_on_erdat AS text FROM invoice_lines
    UNION SELECT valid_from_datab FROM price_records
    UNION SELECT valid_to_datbi FROM price_records
)
WHERE regexp_full_match(text, '[0-9]{8}') AND text >= '19000101'
  AND try_strptime(text, '%Y%m%d') IS NOT NULL
