"""Data quality audits: invalid data, changes made by cleaning, and rows dropped during loads."""
