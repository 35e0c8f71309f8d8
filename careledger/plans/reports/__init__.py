"""Reports on claimed, approved and denied care."""
