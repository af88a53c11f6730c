"""Business logic, expressed as transformations from source DataFrames to result DataFrames."""
