-- The exact column; the two distinct counts are estimates.
SELECT window_name, count(*) AS total_events
FROM $windowed_events
GROUP BY window_name
HAVING count(*) >= 10
