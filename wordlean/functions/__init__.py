"""Column expressions for text, labels, CSV fields, percentages and timestamps."""
