"""Warehouse jobs and analytic queries over the landed feeds."""
