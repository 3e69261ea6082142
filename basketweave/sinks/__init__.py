"""Sinks for reports, quarantined records and updatable tables."""
