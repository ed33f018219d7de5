"""Change data sources: tables, JSON Lines files and topics."""
