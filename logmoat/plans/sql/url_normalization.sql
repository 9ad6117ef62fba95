SELECT request_id, decoded_url, encoding_depth, path_raw, query, path FROM normalized_requests
