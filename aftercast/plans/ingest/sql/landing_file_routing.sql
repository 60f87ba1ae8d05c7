-- uses: file_faults
SELECT file_path, provider, reason,
       folder || CASE WHEN reason IS NULL OR provider = 'kma' THEN 'done/' ELSE 'invalid/' END || file_name AS new_path
FROM file_faults
