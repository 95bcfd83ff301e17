SELECT source_file, count(*) AS rows, CAST(strptime(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS DATE) AS day
FROM house_sales_raw GROUP BY source_file
