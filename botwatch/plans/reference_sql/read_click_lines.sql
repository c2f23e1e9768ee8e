-- Every distinct landed line with its text unchanged.
SELECT DISTINCT log_file, line_no, line AS value FROM click_log_lines
