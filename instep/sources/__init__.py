"""Data sources: message feeds, APIs, spreadsheets, files and topics."""
