-- ISO 8601 text as an instant, or null.
CASE WHEN regexp_full_match(
    $text,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'
) THEN list_filter(
    [
        TRY_CAST(regexp_extract($text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
        - to_hours(coalesce(TRY_CAST(regexp_extract($text, '([+-]\d\d):\d\d$', 1) AS INT), 0))
        - to_minutes(coalesce(TRY_CAST(regexp_replace($text, '^.*([+-])\d\d:(\d\d)$', '\1\2') AS INT), 0))
    ],
    lambda utc: year(utc) BETWEEN 1 AND 9999
)[1] AT TIME ZONE 'UTC' END
