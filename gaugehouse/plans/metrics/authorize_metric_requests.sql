SELECT request_id, required_scope, status
FROM $judged_requests
