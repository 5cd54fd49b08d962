SELECT doc_seq, order_id, reject_reason FROM {{ star/checked_feed }}
