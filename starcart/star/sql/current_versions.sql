WITH checked AS {{ star/checked_feed }}
SELECT * FROM {{ star/winning_versions(checked) }}
