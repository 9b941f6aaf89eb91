"""Rule matching, loading and audits."""
