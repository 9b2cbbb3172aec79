"""End-to-end report plans built from the operators."""
