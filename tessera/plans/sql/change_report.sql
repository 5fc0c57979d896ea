WITH changes AS (
    SELECT seq, id, op, CASE WHEN op IN ('index', 'update') THEN true WHEN op = 'delete' THEN false END AS effect
    FROM doc_changes
), staged AS (
    SELECT *, coalesce(
        last_value(effect IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        id IN (SELECT id FROM file_docs)) AS present
    FROM changes
), outcomes AS (
    SELECT CASE
        WHEN op = 'index' AND present THEN 'replaced' WHEN op = 'index' THEN 'created'
        WHEN op = 'update' AND present THEN 'updated' WHEN op = 'update' THEN 'created'
        WHEN op = 'delete' AND present THEN 'deleted' WHEN op = 'delete' THEN 'not_found'
        ELSE 'failed' END AS outcome
    FROM staged
)
SELECT outcome, count(*)::BIGINT AS n FROM outcomes GROUP BY outcome
