-- Each ward's resort flags in every year from 2026 to 2030.
SELECT
    municipality,
    median(ir_announcement_flag) FILTER (f.transaction_year = 2026) AS ir_announcement_2026,
    median(ir_announcement_flag) FILTER (f.transaction_year = 2027) AS ir_announcement_2027,
    median(ir_announcement_flag) FILTER (f.transaction_year = 2028) AS ir_announcement_2028,
    median(ir_announcement_flag) FILTER (f.transaction_year = 2029) AS ir_announcement_2029,
    median(ir_announcement_flag) FILTER (f.transaction_year = 2030) AS ir_announcement_2030,
    median(ir_development_start_flag) FILTER (f.transaction_year = 2026) AS ir_development_start_2026,
    median(ir_development_start_flag) FILTER (f.transaction_year = 2027) AS ir_development_start_2027,
    median(ir_development_start_flag) FILTER (f.transaction_year = 2028) AS ir_development_start_2028,
    median(ir_development_start_flag) FILTER (f.transaction_year = 2029) AS ir_development_start_2029,
    median(ir_development_start_flag) FILTER (f.transaction_year = 2030) AS ir_development_start_2030,
    median(ir_development_completion_flag) FILTER (f.transaction_year = 2026) AS ir_development_completion_2026,
    median(ir_development_completion_flag) FILTER (f.transaction_year = 2027) AS ir_development_completion_2027,
    median(ir_development_completion_flag) FILTER (f.transaction_year = 2028) AS ir_development_completion_2028,
    median(ir_development_completion_flag) FILTER (f.transaction_year = 2029) AS ir_development_completion_2029,
    median(ir_development_completion_flag) FILTER (f.transaction_year = 2030) AS ir_development_completion_2030,
    median(ir_implementation_flag) FILTER (f.transaction_year = 2026) AS ir_implementation_2026,
    median(ir_implementation_flag) FILTER (f.transaction_year = 2027) AS ir_implementation_2027,
    median(ir_implementation_flag) FILTER (f.transaction_year = 2028) AS ir_implementation_2028,
    median(ir_implementation_flag) FILTER (f.transaction_year = 2029) AS ir_implementation_2029,
    median(ir_implementation_flag) FILTER (f.transaction_year = 2030) AS ir_implementation_2030
FROM silver_transactions
JOIN ward_year_flags f USING (municipality)
GROUP BY ALL
