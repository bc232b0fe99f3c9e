"""Composable DataFrame operators: projections, filters, co-group, unions, and UDFs."""
