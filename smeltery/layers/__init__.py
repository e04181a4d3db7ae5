"""Medallion layers: staged rows (bronze), cleaned and deduplicated transactions (silver) and reports (gold)."""
