"""Readers for landed vendor data and raw tables, always with an explicit schema."""
