SELECT load_day, plant_werks, count(*) AS delivery_count,
       count(*) FILTER (day IS NULL) AS undated_count,
       count(*) FILTER (load_day - day > 3) AS late_count,
       max(load_day - day)::INTEGER AS max_delay_days
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM invoice_lines)
LEFT JOIN real_days ON text = created_on_erdat
GROUP BY ALL
