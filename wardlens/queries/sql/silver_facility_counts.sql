-- Lodging facilities per ward of their address.
SELECT
    CASE
        WHEN instr(facility_location, '区') >= 6 THEN substr(left(facility_location, instr(facility_location, '区')), 7)
    END AS municipality,
    count(*) AS facility_count
FROM raw_lodgings
GROUP BY ALL
