"""Schema-agnostic DataFrame operators and pipeline stages that take column names as arguments."""
