SELECT * EXCLUDE (line_no, valor, estado, readable) FROM candidate_lines WHERE readable
