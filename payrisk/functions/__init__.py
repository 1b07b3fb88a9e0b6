"""Column expressions for cell parsing, arithmetic, labels and policy rules."""
