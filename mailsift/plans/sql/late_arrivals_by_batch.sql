WITH arrivals AS (
    SELECT 'train' AS feed, batch_seq, arrived_at, sent_at FROM train_feed
    UNION ALL
    SELECT 'score', batch_seq, arrived_at, sent_at FROM score_feed
), late AS (
    SELECT *, epoch_us(arrived_at) // 5000000 - epoch_us(sent_at) // 5000000 AS batches FROM arrivals
)
SELECT feed, batch_seq, count(*) AS n_lines, count(*) FILTER (batches > 0) AS n_late,
       count(*) FILTER (sent_at IS NULL) AS n_unknown, greatest(max(coalesce(batches, 0)), 0) AS max_batches_late
FROM late
GROUP BY feed, batch_seq
