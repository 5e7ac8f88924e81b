SELECT plan_id, 'no_groups' AS "check", 'error' AS severity FROM plans
WHERE plan_id NOT IN (SELECT plan_id FROM plan_groups)
UNION ALL
SELECT plan_id, 'no_sellers', 'notice' FROM plans WHERE plan_id NOT IN (SELECT plan_id FROM plan_sellers)
UNION ALL
SELECT plan_id, 'no_companies', 'error' FROM plans WHERE companies IS NULL OR len(companies) = 0
UNION ALL
SELECT CAST(NULL AS BIGINT), 'no_copy_source', 'error'
WHERE NOT EXISTS (SELECT 1 FROM plans p WHERE month(p.effective_date) = 5
                  AND p.plan_id IN (SELECT plan_id FROM plan_groups))
