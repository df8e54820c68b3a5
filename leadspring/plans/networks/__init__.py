"""Graph analysis of people and workspaces linked by shared attributes."""
