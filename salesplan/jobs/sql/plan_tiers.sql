SELECT tier, plan_id FROM tiers
