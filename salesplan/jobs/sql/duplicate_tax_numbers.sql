SELECT regexp_replace(tax_number, '[^0-9]', '', 'g') AS tax_digits, count(*) AS partners, min(partner_id) AS first_partner_id
FROM final_partners
WHERE tax_number IS NOT NULL AND length(regexp_replace(tax_number, '[^0-9]', '', 'g')) > 0
GROUP BY 1 HAVING count(*) >= 2
