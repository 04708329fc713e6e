SELECT * FROM eligibility_by_route@20231231
UNION ALL SELECT * FROM eligibility_by_route@20240131
UNION ALL SELECT * FROM eligibility_by_route@20240229
UNION ALL SELECT * FROM eligibility_by_route@20240331
UNION ALL SELECT * FROM eligibility_by_route@20240430
UNION ALL SELECT * FROM eligibility_by_route@20240531
