-- Whether each file is a resend, is held by the quality gate, or is loaded.
-- uses: file_quality_gate, resent_files
SELECT
    file_no,
    CASE WHEN is_resend THEN 'resend' WHEN verdict = 'hold' THEN 'hold' ELSE 'load' END AS decision,
    gate.records, bad_records, original_file_no
FROM file_quality_gate gate JOIN resent_files USING (file_no)
