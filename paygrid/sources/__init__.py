"""Declared schemas and typed scans of the payroll tables."""
