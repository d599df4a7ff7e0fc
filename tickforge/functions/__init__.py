"""Column-expression building blocks shared by every operator."""
