-- The ward-quarters that gap filling leaves without a price.
SELECT municipality, quarter_start, sale_count FROM ward_panel_filled WHERE filled_price IS NULL
