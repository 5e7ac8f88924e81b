SELECT seller_id, CAST(octet_length(encode(portfolio_note)) AS INTEGER) AS bytes FROM sellers
WHERE octet_length(encode(portfolio_note)) > 100
