-- Raw values that are neither a number nor one of the publisher's stand-ins for one.
SELECT id, column_name, raw_value
FROM (
    UNPIVOT (SELECT * FROM raw_transactions)
    ON transaction_price, coverage_ratio, floor_area_ratio, area_sqm, time_to_station, building_year, transaction_period
    INTO NAME column_name VALUE raw_value
)
WHERE NOT regexp_full_match(
        if(column_name IN ('building_year', 'transaction_period'), left(raw_value, 4), raw_value), ' *[0-9]{1,18} *'
    )
    AND NOT (column_name = 'area_sqm' AND raw_value = '2,000㎡以上')
    AND NOT (column_name = 'building_year' AND raw_value = '戦前')
    AND NOT (
        column_name = 'time_to_station'
        AND replace(raw_value, '〜', '～') IN ('30分～60分', '1H～1H30', '1H30～2H', '2H～')
    )
