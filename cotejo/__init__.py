"""Cotejo audits and reconciles uploaded insurance billing adjustments on Spark."""
