-- Each stored event once per governed time window that holds it.
SELECT w.window_name, e.*
FROM $flattened_events e
JOIN (VALUES ('1h', 1), ('6h', 6), ('24h', 24), ('7d', 168)) w(window_name, hours)
  ON e.event_timestamp >= TIMESTAMPTZ '2026-01-05 00:00:00+00' - to_hours(w.hours)
