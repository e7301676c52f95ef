-- uses: cells
SELECT row_no, column_name, target_table, parent_table, stored_value::BIGINT AS missing_id
FROM cells child
WHERE parent_table IS NOT NULL AND stored_value IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM cells parent
      WHERE parent.key_role = 'serial' AND parent.target_table = child.parent_table
        AND parent.stored_value = child.stored_value
  )
