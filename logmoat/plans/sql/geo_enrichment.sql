SELECT request_id, ip, geo_country, geo_iso FROM web_requests JOIN client_places USING (ip)
