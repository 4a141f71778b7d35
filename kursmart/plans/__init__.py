"""End-to-end jobs over the raw tables, and the per-query entry points built on them."""
