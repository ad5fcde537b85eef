"""Member reports: source reconciliation, document change history and entity resolution of member codes."""
