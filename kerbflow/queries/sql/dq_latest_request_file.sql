SELECT * FROM bronze_request_files WHERE file_name = (SELECT max(file_name) FROM request_files)
