WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, host ORDER BY attempt_id) AS slot_no FROM numbered_attempts
), slotted AS (
    SELECT *, max(at_us - delay_us * slot_no) OVER (PARTITION BY run_id, host ORDER BY attempt_id) AS origin_us,
           if(delay_us > 0, origin_us + delay_us * slot_no, at_us) AS slot_us
    FROM queued
)
SELECT attempt_id, run_id, host, slot_no, make_timestamp(slot_us) AS slot_at, slot_us - at_us AS wait_us FROM slotted
