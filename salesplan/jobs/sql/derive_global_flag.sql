SELECT CASE WHEN count(*) > 0 THEN 'S' ELSE 'N' END AS uses_cut_check, count(*) AS flagged_partners
FROM final_partners WHERE allows_cut IS NOT NULL AND allows_cut <> 'N'
