"""Clean payer reports, registry extracts and manually maintained sheets into load-ready files."""
