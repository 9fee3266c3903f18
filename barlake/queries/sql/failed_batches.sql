-- Spending batches with a NULL user_id or an amount text that is not a number.
WITH ev AS (SELECT DISTINCT * FROM user_events),
v AS (SELECT batch_id, seq, user_id IS NULL AS null_user,
             NOT (spent IS NULL
                  OR regexp_full_match(spent, '[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
                  OR regexp_full_match(lower(spent), '[ \t\r\n]*[+-]?(nan|inf|infinity)[ \t\r\n]*')) AS bad_amount
      FROM ev)
SELECT batch_id,
       CASE WHEN bool_or(null_user) THEN 'null_user_id' ELSE 'invalid_spent' END AS reason,
       count(DISTINCT seq) AS n_rows
FROM v GROUP BY batch_id
HAVING bool_or(null_user) OR bool_or(bad_amount)
