"""Column expressions and date helpers shared by every operator."""
