-- The city's sales with typed columns and flags for censored or ranged values.
SELECT
    id, property_type, price_info_class, municipality_code,
    substr(municipality, 4) AS municipality,
    nearest_station, layout, structure, current_use, future_use, city_planning, renovation, transaction_notes,
    TRY_CAST(regexp_extract(r.transaction_price, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS transaction_price,
    TRY_CAST(regexp_extract(r.coverage_ratio, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS coverage_ratio,
    TRY_CAST(regexp_extract(r.floor_area_ratio, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS floor_area_ratio,
    TRY_CAST(regexp_extract(r.area_sqm, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS area_sqm,
    (r.area_sqm IS NOT DISTINCT FROM '2,000㎡以上')::BIGINT AS area_no_max_limit_flag,
    TRY_CAST(regexp_extract(left(r.building_year, 4), '^ *([0-9]+) *$', 1) AS BIGINT) AS building_year,
    (r.building_year IS NOT DISTINCT FROM '戦前')::BIGINT AS building_before_war_flag,
    coalesce(contains(walk, '～'), false)::BIGINT AS time_range_write_flag,
    (walk IS NOT DISTINCT FROM '2H～')::BIGINT AS time_no_max_limit_flag,
    CASE walk
        WHEN '30分～60分' THEN 45 WHEN '1H～1H30' THEN 75 WHEN '1H30～2H' THEN 105 WHEN '2H～' THEN 135
        ELSE TRY_CAST(regexp_extract(walk, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)
    END AS time_to_station,
    TRY_CAST(regexp_extract(left(transaction_period, 4), '^ *([0-9]+) *$', 1) AS BIGINT) AS transaction_year,
    coalesce(list_position(['1', '2', '3', '4'], substr(transaction_period, 7, 1)), 1)::BIGINT AS transaction_quarter
FROM (SELECT *, replace(time_to_station, '〜', '～') AS walk FROM raw_transactions) r
WHERE starts_with(r.municipality, '大阪市')
