"""DataFrame plans for the audit: lines, verdicts, roster, updates, amounts and the report."""
