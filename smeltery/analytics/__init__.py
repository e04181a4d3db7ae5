"""Reports beyond the six gold tables: trends, accounts, counterparties, amounts and money flows."""
