-- Every sale with the gap between its price and the stored model's valuation.
SELECT id, municipality, s.transaction_price, prediction, s.transaction_price - prediction AS price_gap
FROM score_sales s
JOIN silver_transactions USING (id)
