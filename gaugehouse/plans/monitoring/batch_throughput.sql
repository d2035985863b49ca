WITH attempts AS (
    SELECT batch_id, count(*) OVER (PARTITION BY batch_id) AS attempts, started_at,
           count(*) AS partition_count,
           sum(greatest(end_offset - start_offset, 0))::BIGINT AS offset_count,
           count(committed_at) = count(*) AS succeeded,
           if(succeeded, (epoch_us(max(committed_at)) - epoch_us(started_at)) / 1000, NULL)
               AS duration_ms
    FROM consumer_progress
    GROUP BY batch_id, started_at
    QUALIFY started_at = max(started_at) OVER (PARTITION BY batch_id)
)
SELECT *, if(duration_ms > 0, 1000 * offset_count / duration_ms, NULL) AS offsets_per_second
FROM attempts
