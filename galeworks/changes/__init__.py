"""Change data capture for the alert table: deriving, encoding, reading and auditing changes."""
