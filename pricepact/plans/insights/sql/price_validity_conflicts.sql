WITH period AS (
    SELECT dense_rank() OVER (ORDER BY source, material_matnr, price_list_pltypd, vendor_lifnr)
        AS id,
           source, material_matnr, price_list_pltypd, vendor_lifnr, condition_record_no_knumh,
           a.day AS opens, b.day + 1 AS closes
    FROM price_records
    JOIN real_days a ON a.text = valid_from_datab JOIN real_days b ON b.text = valid_to_datbi
    WHERE material_matnr IS NOT NULL AND a.day <= b.day
), stretch AS (
    SELECT id, day, lead(day) OVER (PARTITION BY id ORDER BY day) AS next_day
    FROM (SELECT id, opens AS day FROM period UNION SELECT id, closes FROM period)
    QUALIFY next_day IS NOT NULL
), counted AS (
    SELECT s.*, CASE count(DISTINCT condition_record_no_knumh)
                     WHEN 0 THEN 'gap' WHEN 1 THEN 'fine' ELSE 'overlap' END AS finding
    FROM stretch s LEFT JOIN period p ON p.id = s.id AND opens <= day AND day < closes
    GROUP BY s.id, day, next_day
), run AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY day)
              - row_number() OVER (PARTITION BY id, finding ORDER BY day) AS run_id
    FROM counted
)
SELECT source, material_matnr, price_list_pltypd, vendor_lifnr,
       strftime(min(day), '%Y%m%d') AS first_day, strftime(max(next_day) - 1, '%Y%m%d') AS last_day,
       finding, (max(next_day) - min(day))::INTEGER AS day_count
FROM run
JOIN (SELECT DISTINCT id, source, material_matnr, price_list_pltypd, vendor_lifnr FROM period)
    USING (id)
WHERE finding <> 'fine'
GROUP BY source, material_matnr, price_list_pltypd, vendor_lifnr, finding, run_id
