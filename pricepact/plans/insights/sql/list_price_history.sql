SELECT material_matnr, price_list_pltypd, valid_from_datab, piece_price,
       lag(piece_price) OVER earlier AS previous_price,
       (day - lag(day) OVER earlier)::INTEGER AS days_since_previous,
       piece_price / lag(piece_price) OVER earlier AS price_ratio
FROM (SELECT material_matnr, price_list_pltypd, valid_from_datab, day,
             min(piece_price) AS piece_price
      FROM list_piece_prices JOIN real_days ON text = valid_from_datab
      WHERE source IN ('A729', 'A942') AND material_matnr IS NOT NULL
        AND price_list_pltypd IS NOT NULL
      GROUP BY ALL)
WINDOW earlier AS (PARTITION BY material_matnr, price_list_pltypd ORDER BY day)
