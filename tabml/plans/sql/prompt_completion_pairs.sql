WITH t AS (SELECT DISTINCT * FROM conversations),
n AS (SELECT *, min(turn) OVER (PARTITION BY conv_id ORDER BY turn RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_turn FROM t),
u AS (SELECT * FROM n WHERE role = 'user' AND text IS NOT NULL AND turn IS NOT NULL)
SELECT u.conv_id, u.turn, u.text AS prompt, ' ' || a.text AS completion FROM u
JOIN t a ON a.conv_id = u.conv_id AND a.turn = u.next_turn AND a.role = 'assistant' AND a.text IS NOT NULL
