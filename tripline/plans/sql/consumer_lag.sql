SELECT o.offset_id, o.subscription_id, o.shard_id, o.committed_seq,
  CAST(count(CASE WHEN p.seq IS NOT NULL AND (o.committed_seq < 0 OR p.seq > o.committed_seq) THEN 1 END) AS BIGINT) AS pending_rows,
  count(DISTINCT CASE WHEN o.committed_seq < 0 OR p.seq > o.committed_seq THEN p.seq END) AS pending_seqs,
  min(CASE WHEN o.committed_seq < 0 OR p.seq > o.committed_seq THEN p.system_time END) AS oldest_pending,
  max(p.system_time) AS newest,
  epoch_us(max(p.system_time)) // 1000 - epoch_us(min(CASE WHEN o.committed_seq < 0 OR p.seq > o.committed_seq THEN p.system_time END)) // 1000 AS lag_ms
FROM queue_offsets o LEFT JOIN telemetry_packets p ON p.shard_id = o.shard_id
GROUP BY o.offset_id, o.subscription_id, o.shard_id, o.committed_seq
