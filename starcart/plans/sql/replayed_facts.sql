WITH filed AS (
    SELECT row_number() OVER (ORDER BY file_id, doc_no) AS doc_seq, NULL AS fetched_at, document
    FROM {{ sources/file_documents }}
),
checked AS {{ star/checked_documents(filed) }}
SELECT * FROM {{ star/facts_of_documents(checked) }}
