WITH t AS (SELECT
  CASE WHEN regexp_matches(trim(price), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(price) AS DOUBLE) END AS sale_price,
  CASE WHEN regexp_matches(trim(bedrooms), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trunc(CAST(trim(bedrooms) AS DOUBLE)) AS INTEGER) END AS num_bedrooms,
  CASE WHEN regexp_matches(trim(bathrooms), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(bathrooms) AS DOUBLE) END AS num_bathrooms,
  CASE WHEN regexp_matches(trim(sqft_living), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trunc(CAST(trim(sqft_living) AS DOUBLE)) AS INTEGER) END AS sq_ft_living,
  CASE WHEN regexp_matches(trim(sqft_lot), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trunc(CAST(trim(sqft_lot) AS DOUBLE)) AS INTEGER) END AS sq_ft_lot,
  CASE WHEN regexp_matches(trim(yr_built), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trunc(CAST(trim(yr_built) AS DOUBLE)) AS INTEGER) END AS year_built,
  CASE WHEN regexp_matches(trim(yr_renovated), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trunc(CAST(trim(yr_renovated) AS DOUBLE)) AS INTEGER) END AS year_renovated,
  trim(zipcode) AS zip_code FROM house_sales_raw)
SELECT *, floor(sale_price / sq_ft_living * 100 + 0.5) / 100 AS price_per_sqft, CAST(2024 - year_built AS INTEGER) AS property_age,
  CASE WHEN sq_ft_living < 1500 THEN 'small' WHEN sq_ft_living < 3000 THEN 'medium' ELSE 'large' END AS size_category,
  CASE WHEN sale_price < 300000 THEN 'budget' WHEN sale_price < 700000 THEN 'mid_range' ELSE 'luxury' END AS price_category,
  CASE WHEN year_renovated > 0 THEN 1 ELSE 0 END AS was_renovated
FROM t WHERE num_bedrooms BETWEEN 1 AND 10 AND sale_price > 0 AND sq_ft_living > 0
