"""Generic DataFrame operators, parameterized by key and measure columns, with no flat- or ward-specific logic."""
