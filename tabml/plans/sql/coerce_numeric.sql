SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_matches(trim(v), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AS failures,
  count(*) FILTER (WHERE v IS NOT NULL AND regexp_matches(trim(v), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) AS parsed FROM (
  SELECT 'price' AS column_name, price AS v FROM house_sales_raw UNION ALL SELECT 'bedrooms', bedrooms FROM house_sales_raw
  UNION ALL SELECT 'bathrooms', bathrooms FROM house_sales_raw UNION ALL SELECT 'sqft_living', sqft_living FROM house_sales_raw
  UNION ALL SELECT 'sqft_lot', sqft_lot FROM house_sales_raw UNION ALL SELECT 'yr_built', yr_built FROM house_sales_raw
  UNION ALL SELECT 'yr_renovated', yr_renovated FROM house_sales_raw) GROUP BY column_name
