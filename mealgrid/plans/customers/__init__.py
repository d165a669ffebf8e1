"""Cross-table customer analytics: profiles, duplicate accounts and lookalikes."""
