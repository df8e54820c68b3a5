"""Load and maintain the input tables for the lead query."""
