-- user_dim after applying every loadable batch in batch_id order.
WITH ev AS (SELECT DISTINCT * FROM user_events),
bad AS (SELECT batch_id FROM ev GROUP BY batch_id
        HAVING bool_or(user_id IS NULL OR NOT (spent IS NULL OR regexp_full_match(spent, '[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*') OR regexp_full_match(lower(spent), '[ \t\r\n]*[+-]?(nan|inf|infinity)[ \t\r\n]*')))),
ok AS (SELECT * FROM ev WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
last AS (SELECT user_id, email FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, seq DESC) AS rn FROM ok)
         WHERE rn = 1),
first AS (SELECT user_id, received_at FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY batch_id, seq) AS rn FROM ok)
          WHERE rn = 1)
SELECT coalesce(d.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.email ELSE d.email END AS email,
       CASE WHEN d.user_id IS NOT NULL THEN d.updated_at ELSE f.received_at END AS updated_at
FROM user_dim d FULL OUTER JOIN last l ON d.user_id = l.user_id
LEFT JOIN first f ON f.user_id = l.user_id
