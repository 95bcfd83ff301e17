SELECT block_id, CAST(total_rooms AS DOUBLE) / nullif(households, 0) AS rooms_per_household,
  CAST(total_bedrooms AS DOUBLE) / nullif(total_rooms, 0) AS bedrooms_per_room, CAST(population AS DOUBLE) / nullif(households, 0) AS population_per_household,
  median_income * housing_median_age AS income_x_age FROM housing_blocks
