SELECT block_id, CASE WHEN row_number() OVER (ORDER BY block_id) <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'validation' END AS split FROM housing_blocks
