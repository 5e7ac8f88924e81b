, candidates AS (
    SELECT partner_id, change_seq, field_pos, field, old_value AS content, changed_at - INTERVAL 1 DAY AS logged_at,
           'old' AS kind, 0 AS kind_pos FROM field_changes
    UNION ALL
    SELECT partner_id, change_seq, field_pos, field, new_value, changed_at, 'new', 1 FROM field_changes
)
SELECT c.partner_id, c.change_seq, c.field, c.content, c.logged_at, c.kind FROM candidates c
WHERE c.kind = 'new' OR c.content IS NULL
   OR NOT EXISTS (SELECT 1 FROM candidates e
                  WHERE e.partner_id = c.partner_id AND e.content = c.content
                    AND (e.change_seq < c.change_seq
                         OR (e.change_seq = c.change_seq AND e.field_pos < c.field_pos)
                         OR (e.change_seq = c.change_seq AND e.field_pos = c.field_pos AND e.kind_pos < c.kind_pos)))
