SELECT make_timestamp(epoch_us(submitted_at))::DATE - days_back::INTEGER AS window_start,
       material_matnr, count(DISTINCT project_id) AS request_count
FROM (SELECT *, unnest(range(7)) AS days_back
      FROM request_materials JOIN quote_requests USING (project_id))
GROUP BY ALL HAVING count(DISTINCT project_id) >= 2
