"""Approximate queries on compact sketches, where exact results would need to shuffle every ID."""
