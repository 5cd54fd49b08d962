WITH pulled AS {{ sources/feed_documents }}
SELECT * FROM {{ star/checked_documents(pulled) }}
