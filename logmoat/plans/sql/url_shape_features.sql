SELECT request_id,
    length(decoded_url)::int AS url_length,
    length(query)::int AS query_length,
    if(query = '', 0, len(string_split(query, '&')))::int AS num_params,
    len(regexp_extract_all(decoded_url, '[''"<>;%()=-]'))::int AS special_chars,
    len(regexp_extract_all(decoded_url, '[0-9]'))::int AS digit_count,
    len(regexp_extract_all(decoded_url, '[A-Z]'))::int AS upper_count,
    special_chars / greatest(url_length, 1) AS special_ratio,
    digit_count / greatest(url_length, 1) AS digit_ratio,
    upper_count / greatest(url_length, 1) AS upper_ratio,
    coalesce(list_aggregate(regexp_extract_all(decoded_url, '(?s).'), 'entropy'), 0) AS url_entropy
FROM normalized_requests
