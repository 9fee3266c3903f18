-- Spending facts after loading every batch: one per event of a loadable batch, in seq order.
WITH ev AS (SELECT DISTINCT * FROM user_events),
bad AS (SELECT batch_id FROM ev GROUP BY batch_id
        HAVING bool_or(user_id IS NULL OR NOT (spent IS NULL OR regexp_full_match(spent, '[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*') OR regexp_full_match(lower(spent), '[ \t\r\n]*[+-]?(nan|inf|infinity)[ \t\r\n]*')))),
ok AS (SELECT * FROM ev WHERE batch_id NOT IN (SELECT batch_id FROM bad))
SELECT row_number() OVER (ORDER BY seq) AS fact_id, user_id, CASE WHEN regexp_full_match(spent, '[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
            THEN CAST(regexp_replace(spent, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)
            WHEN regexp_full_match(lower(spent), '[ \t\r\n]*[+-]?nan[ \t\r\n]*') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(lower(spent), '[ \t\r\n]*-(inf|infinity)[ \t\r\n]*') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_full_match(lower(spent), '[ \t\r\n]*[+]?(inf|infinity)[ \t\r\n]*') THEN CAST('Infinity' AS DOUBLE)
       END AS amount_spent,
       CAST(received_at AS DATE) AS transaction_date
FROM ok
