WITH logs AS (
    SELECT DISTINCT 'deposit' AS dir, log_name FROM deposit_lines
    UNION SELECT DISTINCT spot, log_name FROM manifest_lines
), ranked AS (
    SELECT dir, split_part(log_name, '.', 1) AS stream, log_name,
           row_number() OVER (PARTITION BY dir, split_part(log_name, '.', 1) ORDER BY log_name DESC) AS rn,
           count(*) OVER (PARTITION BY dir, split_part(log_name, '.', 1)) AS n
    FROM logs
)
SELECT dir, stream, log_name FROM ranked WHERE rn = least(2, n)
