"""Column expressions that never raise on invalid input, with or without ANSI mode."""
