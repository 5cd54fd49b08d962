SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, reject_reason, count(*) AS rejected,
    count(*) / sum(count(*)) OVER (PARTITION BY fetch_date) AS share_of_day, min(doc_seq) AS first_doc_seq
FROM {{ star/checked_feed }}
GROUP BY fetch_date, reject_reason
QUALIFY reject_reason IS NOT NULL
