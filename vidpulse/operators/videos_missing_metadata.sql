-- Videos with no title, by id.
SELECT video_id FROM videos WHERE title IS NULL ORDER BY video_id
