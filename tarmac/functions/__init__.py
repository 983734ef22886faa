"""Column expressions and small plan building blocks shared by the operators."""
