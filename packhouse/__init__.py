"""Bronze, silver and gold tables for a business that picks, packs, checks and ships orders."""
