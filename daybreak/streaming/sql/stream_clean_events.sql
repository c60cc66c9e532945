-- Once all batches are in, the stream has stored what the batch job computes.
SELECT * FROM ${clean_events}
