, per_product AS (
    SELECT product_id, CAST(sum(net) AS DECIMAL(38, 6)) AS net, count(*) AS lines FROM sales_lines GROUP BY product_id
)
SELECT r.rank, r.product_id, p.leaf_id, r.net, r.lines FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY net DESC NULLS LAST, product_id) AS INTEGER) AS rank FROM per_product
) r LEFT JOIN products p ON p.product_id = r.product_id
WHERE r.rank <= 20
