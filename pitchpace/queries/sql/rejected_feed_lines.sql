SELECT file_path, line_no, line_text FROM judged_lines WHERE is_bad
