"""DataFrame operators: classification, normalization, merges, backfill, audits and reports."""
