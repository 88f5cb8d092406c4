"""DataFrame operators: staging, dimensions, facts, reports, checks and audits."""
