"""Writers: text folders, catalog tables and message topics."""
