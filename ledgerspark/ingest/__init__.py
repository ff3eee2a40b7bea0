"""Parse and validate extract lines into typed rows without modifying stored tables."""
