-- The sale cleaning as an analyst's Spark SQL file, for `wardlens materialize-sql`. Copy it to try other rules.
WITH city_sales AS (
    SELECT *, replace(time_to_station, '〜', '～') AS walk, r'\A *([0-9]{1,18}) *\z' AS digits
    FROM raw_transactions
    WHERE startswith(municipality, '大阪市')
)
SELECT
    id, property_type, price_info_class, municipality_code,
    substr(municipality, char_length('大阪市') + 1) AS municipality,
    nearest_station, layout, structure, current_use, future_use, city_planning, renovation, transaction_notes,
    try_cast(regexp_extract(transaction_price, digits) AS BIGINT) AS transaction_price,
    try_cast(regexp_extract(coverage_ratio, digits) AS BIGINT) AS coverage_ratio,
    try_cast(regexp_extract(floor_area_ratio, digits) AS BIGINT) AS floor_area_ratio,
    try_cast(regexp_extract(area_sqm, digits) AS BIGINT) AS area_sqm,
    bigint(area_sqm <=> '2,000㎡以上') AS area_no_max_limit_flag,
    try_cast(regexp_extract(left(building_year, 4), digits) AS BIGINT) AS building_year,
    bigint(building_year <=> '戦前') AS building_before_war_flag,
    bigint(contains(walk, '～') IS TRUE) AS time_range_write_flag,
    bigint(walk <=> '2H～') AS time_no_max_limit_flag,
    coalesce(
        map('30分～60分', 45, '1H～1H30', 75, '1H30～2H', 105, '2H～', 135)[walk],
        try_cast(regexp_extract(walk, digits) AS BIGINT)
    ) AS time_to_station,
    try_cast(regexp_extract(left(transaction_period, 4), digits) AS BIGINT) AS transaction_year,
    greatest(array_position(array('1', '2', '3', '4'), substr(transaction_period, 7, 1)), 1) AS transaction_quarter
FROM city_sales;
