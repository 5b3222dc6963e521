"""Plans: the shop models, the check suite, history analytics and reports."""
