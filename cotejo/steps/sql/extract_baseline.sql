SELECT * FROM roster_lines
