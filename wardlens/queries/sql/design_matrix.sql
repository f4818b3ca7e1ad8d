-- The id, the target and the model's features.
SELECT
    id, transaction_price,
    * EXCLUDE (
        id, transaction_price, price_per_sqm, property_type, price_info_class, municipality_code,
        area_no_max_limit_flag, time_no_max_limit_flag, nearest_station
    )
FROM feature_table
