-- Each distinct URL after three decoding passes. Where a pass meets invalid UTF-8, it decodes
-- sequence by sequence instead.
WITH RECURSIVE passes(url, pass, text, depth) AS (
    SELECT DISTINCT url, 0, url, 0 FROM raw_requests
    UNION ALL
    SELECT url, pass + 1, decoded, depth + (decoded <> text)::int
    FROM (
        SELECT *, replace(text, '+', ' ') AS spaced,
            coalesce(try(url_decode(spaced)), array_to_string(list_transform(
                regexp_extract_all(spaced,
                    '(?is)%(c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]'
                    || '|%(e0%[ab]|e[1-9a-cef]%[89ab]|ed%[89])[0-9a-f](%[89ab][0-9a-f])?'
                    || '|%(f0%[9ab]|f[1-3]%[89ab]|f4%8)[0-9a-f](%[89ab][0-9a-f]){0,2}'
                    || '|%[0-9a-f]{2}|.'),
                lambda piece: coalesce(try(url_decode(piece)), chr(65533))), '')) AS decoded
        FROM passes WHERE pass < 3
    )
)
SELECT url, text AS decoded_url, depth AS encoding_depth FROM passes WHERE pass = 3
