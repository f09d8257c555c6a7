"""Column expressions for call records, phone numbers, timestamps and billing lines."""
