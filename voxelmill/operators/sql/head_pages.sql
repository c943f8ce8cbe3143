-- First 400 pages of every file, repeats once, invalid planes kept.
SELECT DISTINCT ON (path, page, c) path, page, c, pixels FROM frame_pages WHERE page < 400
