SELECT * FROM loads
