SELECT request_id,
    COLUMNS('^(url_length|query_length|num_params|special_chars|\w+_ratio|url_entropy)$')::double,
    COLUMNS('^(has_\w+|method_is_post|is_rare_method|is_404)$')::double,
    (label <> 'benign')::int AS y
FROM request_labels JOIN url_shape_features USING (request_id) JOIN request_flags USING (request_id)
