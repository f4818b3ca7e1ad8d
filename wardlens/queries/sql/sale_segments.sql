-- One row for each segment that a sale belongs to.
SELECT * FROM (
    UNPIVOT (
        SELECT
            id, municipality, transaction_year, price_per_sqm,
            layout AS "間取り",
            CASE
                WHEN time_to_station <= 10 THEN '駅徒歩10分以内（駅チカ）'
                WHEN time_to_station > 10 THEN '駅徒歩11分以上（駅トオ）'
            END AS "駅距離",
            CASE WHEN building_year >= 2000 THEN '築浅' WHEN building_year < 2000 THEN '築古' END AS "築年数",
            if(renovation = '改装済み', 'リノベ済み', '未リノベ・不明') AS "リノベ有無",
            structure AS "構造"
        FROM sale_unit_prices
    )
    ON "間取り", "駅距離", "築年数", "リノベ有無", "構造" INTO NAME attribute_type VALUE attribute_value
)
