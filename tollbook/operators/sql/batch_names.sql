-- uses: backlog_manifest
SELECT batch_no, file_name FROM backlog_manifest
