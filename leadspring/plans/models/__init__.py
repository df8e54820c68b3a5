"""Scoring and prediction models for lead prioritisation, messaging and outreach suppression."""
