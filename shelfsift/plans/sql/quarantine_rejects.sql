SELECT source, record_id, run_id, site_id, page_num, pos, raw_name AS name_raw, reasons
FROM checked_rows
WHERE len(reasons) > 0
