"""Models trained on audited lines: expected premiums, rejection risk, anomaly detection and rule suggestions."""
