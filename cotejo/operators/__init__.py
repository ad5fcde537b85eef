"""Generic, skew-resistant DataFrame operators with no billing-specific logic."""
