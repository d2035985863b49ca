-- The hours that are forecast, and the demand that the forecast is compared with.
WITH calls AS (
    SELECT provider, date_trunc('hour', event_timestamp) AS called_in,
           greatest(prompt_tokens, 0) + greatest(completion_tokens, 0) AS tokens
    FROM $flattened_events
), hours AS (
    SELECT provider,
           TIMESTAMPTZ '2026-01-04 00:00:00+00' + to_hours(unnest(range(24))) AS hour_start
    FROM calls
    WHERE called_in::DATE BETWEEN DATE '2025-12-26' AND DATE '2026-01-03'
    GROUP BY provider
    HAVING count(*) >= 10
)
SELECT provider, hour_start,
       sum(if(called_in = hour_start, tokens, 0))::BIGINT AS actual_tokens,
       sum(if(epoch(called_in) = epoch(hour_start) - 86400, tokens, 0))::BIGINT
           AS previous_day_tokens
FROM hours JOIN calls USING (provider)
GROUP BY ALL
