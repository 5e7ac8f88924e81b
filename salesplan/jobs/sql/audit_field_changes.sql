SELECT change_seq, partner_id, CAST(field_pos AS INTEGER) AS field_pos, field, old_value, new_value, changed_at
FROM field_changes
