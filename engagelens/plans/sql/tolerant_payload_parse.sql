SELECT kind, request_key, page, fetched_at, status, code, has_data FROM parsed
