-- Common definitions: qualifying sales lines, ancestors up to five hops, nearest listed plan group.
WITH RECURSIVE
sales_lines AS (
    SELECT DISTINCT ON (i.invoice_id, i.line_seq)
        i.invoice_id, i.line_seq, h.company_id, h.seller_id, h.partner_id, i.product_id, p.leaf_id,
        CAST(h.billed_at AS DATE) AS day,
        CAST((i.gross - i.discount - i.rebate + i.subst_tax + i.excise_tax) * h.item_factor
             * (CASE WHEN o.is_bonus = 'S' THEN 0 ELSE o.return_sign END) AS DECIMAL(20, 6)) AS net
    FROM invoice_items i
    JOIN invoices h ON h.invoice_id = i.invoice_id
    JOIN (SELECT DISTINCT op_code, op_version_at, is_bonus, return_sign
          FROM operation_types WHERE flow_sign = -1) o
      ON o.op_code = h.op_code AND o.op_version_at = h.op_version_at
    LEFT JOIN products p ON p.product_id = i.product_id
    WHERE h.op_code = 3200 AND h.einvoice_status = 'A' AND h.billed_at IS NOT NULL
),
anc(group_id, ancestor_id, hops) AS (
    SELECT group_id, group_id, 0 FROM product_groups
    UNION ALL
    SELECT a.group_id, g.parent_id, a.hops + 1
    FROM anc a JOIN product_groups g ON g.group_id = a.ancestor_id
    WHERE g.parent_id IS NOT NULL AND a.hops < 5
),
listed AS (SELECT DISTINCT plan_id, group_id FROM plan_groups),
mapping AS (
    SELECT l.plan_id, a.group_id AS leaf_id, a.ancestor_id AS group_id, a.hops
    FROM anc a JOIN listed l ON l.group_id = a.ancestor_id
    WHERE a.hops = (SELECT min(a2.hops) FROM anc a2 JOIN listed l2 ON l2.group_id = a2.ancestor_id
                    WHERE a2.group_id = a.group_id AND l2.plan_id = l.plan_id)
),
first_group_row AS (
    SELECT pg.* FROM plan_groups pg
    WHERE pg.group_seq = (SELECT min(q.group_seq) FROM plan_groups q
                          WHERE q.plan_id = pg.plan_id AND q.group_id = pg.group_id)
),
selected_plans AS (SELECT plan_id FROM plans WHERE effective_date = DATE '2025-06-01'),
py_lines AS (SELECT * FROM sales_lines WHERE day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
pm_lines AS (SELECT * FROM sales_lines WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'),
pm_seller_revenue AS (
    SELECT s.seller_id,
           CASE WHEN s.is_active = 'S'
                THEN coalesce((SELECT sum(l.net) FROM pm_lines l WHERE l.seller_id = s.seller_id), 0)
                ELSE 0 END AS revenue
    FROM sellers s
),
elements AS (
    SELECT p.plan_id, e.c.company_seq AS company_seq, e.c.company_id AS company_id,
           e.c.baseline AS baseline, e.c.growth_pct AS growth_pct
    FROM plans p, (SELECT unnest(p.companies) AS c) e
    WHERE p.plan_id IN (SELECT plan_id FROM selected_plans)
),
sel_mapping AS (SELECT * FROM mapping WHERE plan_id IN (SELECT plan_id FROM selected_plans)),
tiers AS (
    SELECT CAST(row_number() OVER (ORDER BY plan_id) AS INTEGER) AS tier, plan_id
    FROM plans
    WHERE is_active = 'S' AND effective_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
      AND plan_id IN (SELECT plan_id FROM plan_groups)
),
distinct_changes AS (SELECT DISTINCT ON (change_seq) * FROM partner_changes),
flex_rejected AS (
    SELECT change_seq FROM distinct_changes
    WHERE op IN ('I', 'U') AND after.flex_balance < 0
      AND after.flex_balance < coalesce(before.flex_balance, 0)
),
accepted_changes AS (
    SELECT * FROM distinct_changes d
    WHERE change_seq NOT IN (SELECT change_seq FROM flex_rejected)
      AND NOT (op = 'D' AND (partner_id = 0 OR EXISTS (SELECT 1 FROM invoices h WHERE h.partner_id = d.partner_id)))
),
final_partners AS (
    SELECT c.partner_id, c.after.name AS name, c.after.legal_name AS legal_name, c.after.tax_number AS tax_number,
           c.after.state_registration AS state_registration, c.after.street_number AS street_number,
           c.after.address_extra AS address_extra, c.after.street_id AS street_id,
           c.after.district_id AS district_id, c.after.city_id AS city_id, c.after.flex_balance AS flex_balance,
           c.after.allows_cut AS allows_cut, c.change_seq AS last_change_seq, c.changed_at AS last_changed_at
    FROM accepted_changes c
    WHERE c.op <> 'D'
      AND c.change_seq = (SELECT max(c2.change_seq) FROM accepted_changes c2 WHERE c2.partner_id = c.partner_id)
),
fiscal AS (
    SELECT DISTINCT h.partner_id FROM invoices h
    WHERE h.partner_id IN (SELECT partner_id FROM partner_changes)
      AND EXISTS (SELECT 1 FROM operation_types o WHERE o.op_code = h.op_code
                  AND o.op_version_at = h.op_version_at AND o.fiscal_book <> 'N')
),
field_changes AS (
    SELECT * FROM (
        SELECT c.change_seq, c.partner_id, f.pos AS field_pos, f.name AS field, f.old_value, f.new_value,
               f.changed AS is_changed, c.changed_at
        FROM accepted_changes c,
             (SELECT unnest([
                {'pos': 1, 'name': 'legal_name', 'old_value': c.before.legal_name, 'new_value': c.after.legal_name,
                 'changed': coalesce(c.before.legal_name, 'null') <> coalesce(c.after.legal_name, 'null')},
                {'pos': 2, 'name': 'tax_number', 'old_value': c.before.tax_number, 'new_value': c.after.tax_number,
                 'changed': coalesce(c.before.tax_number, 'null') <> coalesce(c.after.tax_number, 'null')},
                {'pos': 3, 'name': 'state_registration', 'old_value': c.before.state_registration,
                 'new_value': c.after.state_registration,
                 'changed': coalesce(c.before.state_registration, 'null') <> coalesce(c.after.state_registration, 'null')},
                {'pos': 4, 'name': 'street_number', 'old_value': c.before.street_number,
                 'new_value': c.after.street_number,
                 'changed': coalesce(c.before.street_number, 'null') <> coalesce(c.after.street_number, 'null')},
                {'pos': 5, 'name': 'address_extra', 'old_value': c.before.address_extra,
                 'new_value': c.after.address_extra,
                 'changed': coalesce(c.before.address_extra, 'null') <> coalesce(c.after.address_extra, 'null')},
                {'pos': 6, 'name': 'street_id', 'old_value': CAST(c.before.street_id AS VARCHAR),
                 'new_value': CAST(c.after.street_id AS VARCHAR),
                 'changed': coalesce(c.before.street_id, 0) <> coalesce(c.after.street_id, 0)},
                {'pos': 7, 'name': 'district_id', 'old_value': CAST(c.before.district_id AS VARCHAR),
                 'new_value': CAST(c.after.district_id AS VARCHAR),
                 'changed': coalesce(c.before.district_id, 0) <> coalesce(c.after.district_id, 0)},
                {'pos': 8, 'name': 'city_id', 'old_value': CAST(c.before.city_id AS VARCHAR),
                 'new_value': CAST(c.after.city_id AS VARCHAR),
                 'changed': coalesce(c.before.city_id, 0) <> coalesce(c.after.city_id, 0)}
             ]) AS f) u
        WHERE c.op = 'U' AND c.partner_id IN (SELECT partner_id FROM fiscal)
    ) WHERE is_changed
),
transfers_given AS (
    SELECT line_no, nullif(trim(id, ' '), '') AS id, nullif(trim(changed_at, ' '), '') AS changed_at,
           nullif(trim(partner_id, ' '), '') AS partner_id, nullif(trim(new_seller_id, ' '), '') AS new_seller_id,
           nullif(trim(user_id, ' '), '') AS user_id, nullif(trim(old_seller_id, ' '), '') AS old_seller_id,
           nullif(trim(kind, ' '), '') AS kind, nullif(trim(region_id, ' '), '') AS region_id,
           nullif(trim(restore_code, ' '), '') AS restore_code
    FROM transfer_log
),
transfers_well_formed AS (
    SELECT line_no, TRY_CAST(id AS BIGINT) AS id, TRY_CAST(changed_at AS TIMESTAMP) AS changed_at,
           TRY_CAST(partner_id AS BIGINT) AS partner_id, TRY_CAST(new_seller_id AS BIGINT) AS new_seller_id,
           TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(old_seller_id AS BIGINT) AS old_seller_id, kind,
           TRY_CAST(region_id AS BIGINT) AS region_id, TRY_CAST(restore_code AS BIGINT) AS restore_code
    FROM transfers_given
    WHERE regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
      AND (partner_id IS NULL OR regexp_full_match(partner_id, '-?[0-9]+') AND TRY_CAST(partner_id AS BIGINT) IS NOT NULL)
      AND coalesce(regexp_full_match(new_seller_id, '-?0*[0-9]{1,5}'), true)
      AND coalesce(regexp_full_match(user_id, '-?0*[0-9]{1,5}'), true)
      AND coalesce(regexp_full_match(old_seller_id, '-?0*[0-9]{1,5}'), true)
      AND coalesce(regexp_full_match(region_id, '-?0*[0-9]{1,10}'), true)
      AND coalesce(regexp_full_match(restore_code, '-?0*[0-9]{1,10}'), true)
      AND (changed_at IS NULL OR TRY_CAST(changed_at AS TIMESTAMP) IS NOT NULL
           AND regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
      AND coalesce(octet_length(encode(kind)) <= 10, true)
),
good_transfers AS (
    SELECT * FROM transfers_well_formed w
    WHERE (new_seller_id IS NULL OR EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = w.new_seller_id))
      AND (old_seller_id IS NULL OR EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = w.old_seller_id))
      AND (user_id IS NULL OR EXISTS (SELECT 1 FROM users u WHERE u.user_id = w.user_id))
      AND (region_id IS NULL OR EXISTS (SELECT 1 FROM records r WHERE r.source = 'sales_regions' AND r.region_id = w.region_id))
      AND (partner_id IS NULL OR EXISTS (SELECT 1 FROM partner_changes c WHERE c.partner_id = w.partner_id))
),
transfers AS (
    SELECT * FROM good_transfers g WHERE line_no = (SELECT min(line_no) FROM good_transfers o WHERE o.id = g.id)
)
