coalesce(json_type($text) <> 'NULL', false)
