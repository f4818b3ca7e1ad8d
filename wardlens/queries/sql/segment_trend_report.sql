-- The host ward's yearly medians by main layout, walk, age and renovation.
SELECT attribute_value, transaction_year, median_price_per_sqm AS price_per_sqm, attribute_type
FROM segment_medians
WHERE municipality = '此花区' AND attribute_type <> '構造'
    AND (attribute_type <> '間取り' OR attribute_value IN ('１Ｋ', '２ＬＤＫ', '３ＬＤＫ', '４ＬＤＫ'))
