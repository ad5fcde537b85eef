"""Financial reports: strict reconciliations, discrepancies, control totals, reversals and samples."""
