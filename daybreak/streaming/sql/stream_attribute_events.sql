-- Once all batches are in, the stream has stored what the batch join computes.
SELECT * FROM ${attributed_events}
