"""Sources: declared table schemas, record validation, wire format decoding and live connectors."""
