-- Working off the runs in portions changes nothing.
SELECT * FROM run_summaries
