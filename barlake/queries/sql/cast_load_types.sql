-- Each spending text parsed as the load would, with its validity.
SELECT DISTINCT seq, spent, CASE WHEN regexp_full_match(spent, '[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
            THEN CAST(regexp_replace(spent, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)
            WHEN regexp_full_match(lower(spent), '[ \t\r\n]*[+-]?nan[ \t\r\n]*') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_full_match(lower(spent), '[ \t\r\n]*-(inf|infinity)[ \t\r\n]*') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_full_match(lower(spent), '[ \t\r\n]*[+]?(inf|infinity)[ \t\r\n]*') THEN CAST('Infinity' AS DOUBLE)
       END AS amount_spent, (spent IS NULL OR regexp_full_match(spent, '[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*') OR regexp_full_match(lower(spent), '[ \t\r\n]*[+-]?(nan|inf|infinity)[ \t\r\n]*')) AS valid
FROM user_events
