SELECT invoice_id, line_seq, company_id, seller_id, partner_id, product_id, leaf_id, day, net FROM sales_lines
