-- Header of each arrived file against the expected column list.
SELECT file_id,
       list_contains(header, 'timestamp') AS has_timestamp,
       list_filter(['back_x', 'back_y', 'back_z', 'thigh_x', 'thigh_y', 'thigh_z', 'label'], lambda c: NOT list_contains(header, c)) AS missing,
       list_filter(header, lambda c: NOT list_contains(['timestamp', 'back_x', 'back_y', 'back_z', 'thigh_x', 'thigh_y', 'thigh_z', 'label'], c)) AS extra,
       list_filter(header, lambda c: list_contains(['timestamp', 'back_x', 'back_y', 'back_z', 'thigh_x', 'thigh_y', 'thigh_z', 'label'], c))
         <> list_filter(['timestamp', 'back_x', 'back_y', 'back_z', 'thigh_x', 'thigh_y', 'thigh_z', 'label'], lambda c: list_contains(header, c)) AS reordered,
       len(list_filter(['back_x', 'back_y', 'back_z', 'thigh_x', 'thigh_y', 'thigh_z', 'label'], lambda c: NOT list_contains(header, c))) = 0 AS usable
FROM recording_files WHERE header IS NOT NULL
