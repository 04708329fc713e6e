SELECT material_matnr, created_on_erdat, material_group_2_mvgr2 FROM invoice_lines
