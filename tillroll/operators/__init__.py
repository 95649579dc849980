"""Generic DataFrame operators, independent of receipts and file ingestion."""
