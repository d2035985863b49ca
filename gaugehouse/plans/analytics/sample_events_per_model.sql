-- How many rows are drawn, and their weight; which ones is left to chance.
SELECT model, unnest(range(1, least(group_rows, 20) + 1))::INT AS sample_no, group_rows,
       group_rows / least(group_rows, 20) AS weight
FROM (SELECT model_name AS model, count(*) AS group_rows FROM $flattened_events GROUP BY model)
