SELECT * FROM edited_points
