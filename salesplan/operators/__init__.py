"""Set operators: product hierarchy, partner change rules, sessions, checks and reports."""
