SELECT partner_id FROM fiscal
