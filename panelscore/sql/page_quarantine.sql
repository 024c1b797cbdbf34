-- Landed pages that cannot be used, with the reason.
SELECT DISTINCT page_id, request_id, page, http_status,
  CASE WHEN http_status <> 200 THEN 'http_status'
       WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY' THEN 'malformed'
       ELSE 'error_message' END AS reason
FROM series_pages
WHERE http_status <> 200
   OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY'
   OR (json_type(body, '$[0]') = 'OBJECT' AND list_contains(json_keys(body, '$[0]'), 'message'))
