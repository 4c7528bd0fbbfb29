"""Column expressions and small per-batch kernels shared by the operators."""
