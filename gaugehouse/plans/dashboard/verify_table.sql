SELECT row_number() OVER (ORDER BY event_timestamp DESC NULLS LAST, whole_row)::INT AS row_no, *
FROM $flattened_events whole_row
QUALIFY row_no <= 10
