"""DataFrame-to-DataFrame operators: binding, cleaning, facts, KPIs, rules, reconciliation."""
