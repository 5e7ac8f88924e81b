SELECT * FROM final_partners
