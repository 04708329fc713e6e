SELECT DISTINCT code AS zone_zzone, zone_zzone AS parent_zone
FROM code_texts
WHERE kind = 'location'
  AND code IN (SELECT zone_zzone FROM code_texts WHERE kind = 'location')
  AND code NOT IN ('ZAGA', 'ZCNC', 'ZCNJ', 'ZCOH', 'ZFCA', 'ZJIL', 'ZRMN', 'ZRVA', 'ZSMO', 'ZSTX',
                   'ZTFL', 'ZTMA', 'ZYOH')
