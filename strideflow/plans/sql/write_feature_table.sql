-- The feature table, unchanged by the CSV round trip.
SELECT window_id, back_x, back_y, back_z, thigh_x, thigh_y, thigh_z, label FROM feature_windows
