"""Domain-agnostic DataFrame algorithms that stay distributed under heavy key skew."""
