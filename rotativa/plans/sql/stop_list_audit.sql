SELECT lower(stopword) AS stopword, count(*)::BIGINT AS entries, count(DISTINCT stopword)::BIGINT AS spellings,
       NOT regexp_matches(lower(stopword), '[^a-zA-Z0-9áéíóúñÁÉÍÓÚÑ]') AS can_match,
       list_contains({builtin_stop_words}, lower(stopword)) AS in_builtin
FROM stop_words WHERE stopword IS NOT NULL GROUP BY lower(stopword)
