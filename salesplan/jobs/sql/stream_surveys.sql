SELECT row_id, source, partner_id,
    CASE WHEN source = 'surveys' THEN surveyed_at
         ELSE greatest(surveyed_at, (SELECT max(s.surveyed_at) FROM records s
                                     WHERE s.source = 'surveys' AND s.partner_id = r.partner_id)) END AS surveyed_at,
    source = 'surveys' AND NOT EXISTS (SELECT 1 FROM records c
                                       WHERE c.source = 'contracts' AND c.partner_id = r.partner_id) AS rejected
FROM records r WHERE source IN ('contracts', 'surveys')
