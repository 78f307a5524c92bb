-- The delivered files with their size, whole-second time and identity.
SELECT *,
       octet_length(content) AS file_size,
       floor(epoch(file_mtime))::BIGINT AS mtime_seconds,
       file_name || ':' || file_size || ':' || mtime_seconds AS file_id
FROM inbox_files
