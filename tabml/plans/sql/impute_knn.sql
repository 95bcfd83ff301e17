WITH s AS (SELECT avg(total_rooms) AS mr, stddev_pop(total_rooms) AS sr, avg(households) AS mh, stddev_pop(households) AS sh,
  avg(population) AS mp, stddev_pop(population) AS sp FROM housing_blocks),
z AS (SELECT block_id, total_bedrooms, (total_rooms - mr) / sr AS a, (households - mh) / sh AS b, (population - mp) / sp AS c FROM housing_blocks, s),
nn AS (SELECT q.block_id, p.total_bedrooms AS v, row_number() OVER (PARTITION BY q.block_id ORDER BY sqrt((q.a - p.a) ^ 2 + (q.b - p.b) ^ 2 + (q.c - p.c) ^ 2), p.block_id) AS rn
  FROM z q JOIN z p ON q.total_bedrooms IS NULL AND p.total_bedrooms IS NOT NULL),
f AS (SELECT block_id, avg(v) AS fill FROM nn WHERE rn <= 5 GROUP BY block_id)
SELECT block_id, coalesce(CAST(total_bedrooms AS DOUBLE), fill) AS total_bedrooms, total_bedrooms IS NULL AND fill IS NOT NULL AS filled
FROM housing_blocks LEFT JOIN f USING (block_id)
