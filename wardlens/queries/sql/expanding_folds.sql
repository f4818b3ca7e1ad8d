-- Sales assigned to three folds with growing training windows.
SELECT fold::BIGINT AS fold, id, transaction_year, if(transaction_year <= last_train, 'train', 'test') AS fold_role
FROM silver_transactions
JOIN (VALUES (1, 2016), (2, 2019), (3, 2022)) folds (fold, last_train)
    ON transaction_year BETWEEN 2014 AND last_train + 3
