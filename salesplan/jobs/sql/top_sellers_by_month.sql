, per_seller AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, company_id, seller_id,
           CAST(sum(net) AS DECIMAL(38, 6)) AS net
    FROM sales_lines WHERE seller_id IS NOT NULL AND seller_id <> 0 GROUP BY ALL
)
SELECT month, company_id, rank, seller_id, net FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month, company_id
                                      ORDER BY net DESC NULLS LAST, seller_id) AS INTEGER) AS rank
    FROM per_seller
) WHERE rank <= 5
