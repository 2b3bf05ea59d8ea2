-- Nothing is lost or changed on the way through CSV.
SELECT * EXCLUDE (province, region, is_weekend) FROM ${star_join_lines}
