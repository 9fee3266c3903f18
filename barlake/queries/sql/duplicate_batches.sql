-- Batches whose row multiset equals that of a batch with a smaller id.
WITH ev AS (SELECT DISTINCT * FROM user_events),
c AS (SELECT batch_id, count(*) AS n_rows,
             list((user_id, email, spent) ORDER BY user_id NULLS FIRST, email NULLS FIRST, spent NULLS FIRST) AS content
      FROM ev GROUP BY batch_id),
o AS (SELECT batch_id, n_rows, min(batch_id) OVER (PARTITION BY content) AS original_batch_id FROM c)
SELECT batch_id, original_batch_id, n_rows FROM o WHERE batch_id <> original_batch_id
