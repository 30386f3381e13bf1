WITH counts AS (
    SELECT count(*) AS total_records, count(if(coalesce(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') = '', 1, NULL))
    FROM imported_records
)
SELECT column_name, total_records, null_count,
       printf('%.1f', null_count / greatest(total_records, 1) * 100)::DOUBLE AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_records)) INTO NAME column_name VALUE null_count)
