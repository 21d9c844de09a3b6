"""Input tables, CSV uploads, result tables and stored models."""
