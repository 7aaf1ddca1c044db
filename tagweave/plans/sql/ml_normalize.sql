SELECT vec_id,
  CASE WHEN embedding IS NULL OR list_count(embedding) < len(embedding) THEN NULL
       WHEN list_sum(list_transform(embedding, lambda x: abs(x))) = 0 THEN list_transform(embedding, lambda x: 0.0)
       ELSE list_transform(embedding, lambda x: CAST(x AS DOUBLE) / list_sum(list_transform(embedding, lambda y: abs(CAST(y AS DOUBLE))))) END AS l1,
  CASE WHEN embedding IS NULL OR list_count(embedding) < len(embedding) THEN NULL
       WHEN list_max(list_transform(embedding, lambda x: abs(x))) = 0 THEN list_transform(embedding, lambda x: 0.0)
       ELSE list_transform(embedding, lambda x: CAST(x AS DOUBLE) / list_max(list_transform(embedding, lambda y: abs(CAST(y AS DOUBLE))))) END AS linf
FROM embeddings
