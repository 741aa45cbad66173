"""DataFrame-to-DataFrame operators: landing, parsing, facts, reconciliation, linking and audits."""
