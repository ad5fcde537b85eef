SELECT * FROM affiliate_updates
