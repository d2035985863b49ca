WITH calls AS (
    SELECT model_name AS model, prompt_tokens AS x, completion_tokens AS y, latency_ms AS z
    FROM $flattened_events
    WHERE model_name IS NOT NULL AND NOT is_anomaly_simulated AND x >= 0 AND y >= 0 AND z >= 0
), fits AS (
    SELECT model, count(*) AS training_rows,
           if(corr(x, y) ^ 2 < 1 - 1e-12, var_pop(x) * var_pop(y) - covar_pop(x, y) ^ 2, NULL) AS d,
           (covar_pop(x, z) * var_pop(y) - covar_pop(y, z) * covar_pop(x, y)) / d AS per_x,
           (covar_pop(y, z) * var_pop(x) - covar_pop(x, z) * covar_pop(x, y)) / d AS per_y,
           avg(z) - per_x * avg(x) - per_y * avg(y) AS base_ms
    FROM calls
    GROUP BY model
    HAVING count(*) >= 10
)
SELECT model, training_rows, base_ms, per_x AS ms_per_prompt_token,
       per_y AS ms_per_completion_token,
       sqrt(avg((z - base_ms - per_x * x - per_y * y) ^ 2)) AS rmse_ms
FROM fits JOIN calls USING (model)
GROUP BY ALL
