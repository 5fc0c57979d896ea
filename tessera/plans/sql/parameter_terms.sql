SELECT id, pos::INTEGER AS pos, p.name AS name, p.value AS value,
       CASE WHEN length(p.name) BETWEEN 5 AND 256 THEN p.name END AS name_term,
       CASE WHEN length(p.value) BETWEEN 5 AND 256 THEN p.value END AS value_term
FROM (SELECT id, unnest(parameters) AS p, unnest(range(1, len(parameters) + 1)) AS pos FROM scene_docs
      WHERE parameters IS NOT NULL)
