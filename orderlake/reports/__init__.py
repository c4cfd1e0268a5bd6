"""Standard reports: business queries, load reconciliation and integrity audits."""
