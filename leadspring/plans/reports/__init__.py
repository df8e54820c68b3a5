"""Reports for tuning the rules, finding sales signals and measuring outreach outcomes."""
