WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT user_id, email FROM user_accounts UNION ALL SELECT user_id, email FROM user_extracts)
    WHERE user_id <> ''
),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT other.user_id, origin
    FROM reached JOIN uses AS own USING (user_id) JOIN uses AS other USING (address)
    WHERE address NOT IN ('', 'unknown@example.com')
)
SELECT user_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
