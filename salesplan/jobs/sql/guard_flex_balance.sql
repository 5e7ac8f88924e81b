SELECT change_seq, partner_id, before.flex_balance AS old_balance, after.flex_balance AS new_balance,
       printf('partner %d: discount balance %s is below zero and below the previous %s', partner_id,
              CAST(after.flex_balance AS VARCHAR), CAST(coalesce(before.flex_balance, 0) AS VARCHAR)) AS reason
FROM distinct_changes
WHERE op IN ('I', 'U') AND after.flex_balance < 0 AND after.flex_balance < coalesce(before.flex_balance, 0)
