SELECT video_id, CAST(count(*) AS INTEGER) AS editors, list_sort(list(editor_name)) AS editor_names
FROM (SELECT DISTINCT video_id, editor_name FROM stats WHERE editor_name IS NOT NULL)
GROUP BY video_id HAVING count(*) > 1
