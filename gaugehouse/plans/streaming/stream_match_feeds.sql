SELECT f.partition_id AS flat_partition, f.msg_offset AS flat_offset,
       n.partition_id AS nested_partition, n.msg_offset AS nested_offset, event_id,
       f.latency_ms AS flat_latency_ms, n.latency_ms AS nested_latency_ms,
       f.service_name IS NOT DISTINCT FROM n.app_id AS same_app
FROM $flat_messages f
JOIN $nested_messages n USING (event_id)
WHERE event_id <> '' AND abs(epoch_us(f.received_at) - epoch_us(n.received_at)) <= 300000000
