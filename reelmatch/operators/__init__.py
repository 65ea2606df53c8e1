"""Composable DataFrame transformations. Operators do not read input paths directly."""
