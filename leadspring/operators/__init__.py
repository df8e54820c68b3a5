"""Generic, skew-resistant DataFrame operators with no lead-specific logic."""
