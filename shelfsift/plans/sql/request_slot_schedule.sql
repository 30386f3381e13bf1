WITH queued AS (
    SELECT *, delay_us * row_number() OVER (PARTITION BY run_id, host ORDER BY at_us, attempt_id) AS queue_us
    FROM numbered_attempts
), slotted AS (
    SELECT *, queue_us + max(at_us - queue_us) OVER (PARTITION BY run_id, host ORDER BY at_us, attempt_id) AS slot_us
    FROM queued
)
SELECT attempt_id, run_id, host, make_timestamp(slot_us) AS slot_at, slot_us - at_us AS wait_us FROM slotted
