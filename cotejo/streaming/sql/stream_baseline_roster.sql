SELECT * FROM baseline_roster
